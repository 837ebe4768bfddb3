"""Training-data operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import gzip
import hashlib
import json
import os
import random
import textwrap
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapak.llm import archives, language, licenses, maxent, nearest, packing, pieces, quality, simhash, urls
from lapak.llm.common import stored, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"
WORDS = {"en": "the of and with house river stone light walking under".split(),
         "de": "der die und mit haus fluss stein licht gehen unter".split()}


def prose(seed, lang="en", n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en", ","]) for _ in range(n))


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, None, 0.0, "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    same = prose(1)
    rows = [(1, same, "en", "a"), (2, same, "en", "a"), (2, same, "en", "a"), (3, None, None, None), (4, "", "en", "a"),
            (5, " \n\t ", "de", "b"), (6, "12 34 !!", "en", "b"), (7, prose(7, "de", 4000), "de", "b"), (8, "é x 日本語 <s>", None, "b")]
    return rows + [(10 + i, prose(i, "de" if i % 2 else "en"), "de" if i % 2 else "en", "c") for i in range(40)]


def test_packing_is_gapless_and_keeps_every_id(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    rows = packing.pack_documents(documents(spark, odd_rows), capacity=256).collect()
    texts = {row[0]: row[1] or "" for row in odd_rows}
    used = {}
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) == sum(len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in odd_rows)


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_covers_all_pieces_and_never_loses_to_best_fit(seed):
    rng = random.Random(seed)
    counts = Counter(min(100, int(rng.lognormvariate(3.2, 0.8)) + 1) for _ in range(300))
    plan = packing.plan_fillings(dict(counts), 100)
    covered = Counter()
    for filling, times in plan:
        assert sum(filling) <= 100
        for size in filling:
            covered[size] += times
    assert covered == counts
    assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(dict(counts), 100))


def test_bin_completion_finds_a_packing_that_best_fit_misses():
    counts = {6: 1, 5: 2, 4: 1, 3: 2, 2: 2}  # 30 in all: 6+4, 5+5, 3+3+2+2
    assert sum(n for _, n in packing.plan_fillings(counts, 10)) == 3


@pytest.mark.parametrize("block", [4000, 3])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(-2 ** 63, 2 ** 63 - 1, 60)]
    for x in prints[:40]:
        for _ in range(5):
            flipped = x & (2 ** 64 - 1)
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                flipped ^= 1 << int(bit)
            prints.append(flipped - 2 ** 64 if flipped >= 2 ** 63 else flipped)
    prints = sorted(set(prints))
    lowest = {x: x for x in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3 and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    links = simhash.near_links(spark.createDataFrame([(x,) for x in prints], "print long"))
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert {x: found.get(x, x) for x in prints} == lowest


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    rows = simhash.near_duplicates(documents(spark, odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    found = {r.doc_id: r for r in rows}
    assert found[2].component_id == 1 and found[4].component_id == 3 and found[3].fingerprint == "0" * 16


def test_quality_counts_and_frequent_lines(spark, odd_rows):
    banner = "Home | News | Contact and more of the same for all readers of this site"
    rows = odd_rows + [(100 + i, f"{banner}\n{prose(500 + i)}", "en", "d") for i in range(30)] + [(200, f"{banner}\nok", "en", "d")]
    rows += [(300 + i, prose(999) + "\n" + prose(998), "en", "d") for i in range(30)]
    found = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        r = found[doc_id]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words)
    assert found[110].kept and len(found[110].removed) == 1
    assert not found[200].kept
    assert found[310].kept and not found[310].removed  # thirty copies of one document are no banner
    kept = quality.keep_good_documents(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert kept.where("doc_id = 110").first().text == prose(510)


def test_menus_of_several_lines_are_removed(spark):
    menu = "\n".join(f"Menu entry {name} with a few words" for name in "abcdefghij")
    rows = [(i, f"{menu}\n{prose(2000 + i, n=6)}\n{prose(4000 + i, n=6)}", "en", "m") for i in range(60)]
    rows += [(100 + i, f"{menu}\n{prose(6000 + i, n=200)}", "en", "m") for i in range(20)]
    story = "\n".join(prose(8000 + i) for i in range(3))
    banners = [f"Banner {name} of this site" for name in "abcdef"]
    rows += [(200 + i, f"{banners[i % 6]}\n{story}\n{banners[i // 6]}", "en", "m") for i in range(36)]
    found = {r.doc_id: r for r in quality.quality_verdicts(documents(spark, rows)).collect()}
    assert all(len(found[i].removed) == 10 for i in [*range(60), *range(100, 120)])
    assert not any(found[i].kept for i in range(60)) and all(found[i].kept for i in range(100, 120))
    assert all(found[i].kept and not found[i].removed for i in range(200, 236))  # one story under changing banners


def test_language_of_held_out_documents(spark, odd_rows):
    docs = documents(spark, odd_rows)
    trees = language.fit(docs.where("doc_id < 30"))
    rows = language.predict(docs, trees, F.col("doc_id")).collect()
    found = {r.doc_id: r for r in rows}
    assert all(found[i].lang_pred == ("de" if i % 2 else "en") for i in range(30, 50))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (3, 4, 5, 6))
    bits = trees.word_bits([b"haus"])[0]
    assert bits[trees.languages.index("de")] < bits[trees.languages.index("en")]


def test_pieces_equal_the_library_and_decode_back():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    texts = [prose(i, "de") for i in range(20)] + ["", "  ", " a  b   c ", "日本語 😀\n\nx", "<s> </s>", "a" * 200, "é ﬁ\x00"]
    ids = [np.frombuffer(x, np.int32).tolist() for x in own.encode(texts)]
    assert ids == library.encode(texts)
    assert own.decode(pa.array([None, *ids, None], pa.list_(pa.int32())).slice(1)) == [*texts, None]


def test_encoded_documents_decode_back(spark, odd_rows):
    docs = documents(spark, odd_rows)
    encoded = pieces.encode_texts(docs, "doc_id", verify=True)
    assert encoded.where("round_trip").count() == len(odd_rows)
    decoded = pieces.decode_ids(encoded, "doc_id").select("doc_id", "text")
    assert sorted(map(tuple, decoded.collect())) == sorted((row[0], row[1] or "") for row in odd_rows)


def test_licence_notices(spark):
    docs = documents(spark, [(1, "intro words here\nReleased under the MIT License.", None, None), (2, None, None, None), (3, "", None, None),
                             (4, "Licensed under the Apache License, Version 2.0.", None, None), (5, prose(3), None, None)])
    found = {(r.doc_id, r.line, r.licence) for r in licenses.licence_notices(docs).collect()}
    assert found == {(1, 1, "MIT"), (4, 0, "Apache-2.0")}


def test_licence_notices_equal_a_comparison_with_every_template(spark):
    """Notices with words dropped, doubled or put in, on both sides of the threshold."""
    rng, rows = random.Random(5), []
    for doc_id in range(150):
        lines = []
        for _ in range(rng.randint(1, 2)):
            words = rng.choice(licenses.templates())[1].split()
            for _ in range(rng.randint(0, 1 + len(words) // 5)):
                at = rng.randrange(len(words))
                words[at] = rng.choice(["", f"{words[at]} {words[at]}", f"{words[at]} und", "--"])
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines), None, None))
    known, wanted = [(set(licenses.bigrams(text)), name) for name, text in licenses.templates()], set()
    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        for line, part in [*enumerate(lines), *([(-1, text)] if len(lines) > 1 else [])]:
            pairs = set(licenses.bigrams(part))
            dice, name = min((-2 * len(pairs & other) / (len(pairs) + len(other)), name) for other, name in known)
            if -dice >= licenses.THRESHOLD:
                wanted.add((doc_id, line, name, -dice))
    found = {tuple(row) for row in licenses.licence_notices(documents(spark, rows)).collect()}
    assert found == wanted and 50 < len(found) < 250


def test_whole_licences_and_notices_in_sentences_are_found(spark):
    rows = [(i, "Copyright 2020 Someone\n\n" + textwrap.fill(text, 60) + "\n\nmore words follow here", None, None)
            for i, text in enumerate(licenses.TEXTS.values())]
    rows += [(100, "The code in this post is released under the MIT License, so you may use it.", None, None), (101, None, None, None),
             (102, "", None, None), (103, prose(3), None, None), (104, "license", None, None),
             (105, f"{licenses.TEXTS['MIT']}\n{licenses.TEXTS['BSD-3-Clause']}", None, None),
             (106, prose(4, n=30_000) + " Released under the ISC License.", None, None)]
    found = sorted((r.doc_id, r.first_word, r.licence) for r in licenses.licence_passages(documents(spark, rows)).collect())
    assert [(i, name) for i, _, name in found] == [*enumerate(licenses.TEXTS), (100, "MIT"), (105, "MIT"), (105, "BSD-3-Clause"), (106, "ISC")]
    assert found[-4][1] == 6 and found[-1][1] == 30_000


def test_licence_passages_equal_a_comparison_of_every_window(spark):
    """Damaged notices within other words: a document has a passage just when some window is similar enough."""
    rng, rows, wanted = random.Random(8), [], {}
    texts = [*licenses.templates(), *licenses.TEXTS.items()]
    known = {(frozenset(licenses.bigrams(text)), len(licenses.WORD.findall(text.lower())) - 1) for _, text in texts}
    for doc_id in range(80):
        words = rng.choice(texts)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 7)):
            words[rng.randrange(len(words))] = rng.choice(["", "und", "--"])
        text = " ".join([prose(doc_id, n=5), *words, prose(doc_id + 1, n=5)])
        rows.append((doc_id, text, None, None))
        plain = licenses.WORD.findall(text.lower())
        pairs = [f"{a} {b}" for a, b in zip(plain, plain[1:])]
        windows = [(len(template.intersection(pairs[i:i + length])), -len(template) - length)
                   for template, length in known for i in range(len(pairs))]
        shared, both = max(w for w in [*windows, (0, -1)] if w[0] == 0 or -2 * w[0] / w[1] >= licenses.THRESHOLD - 1e-9)
        if shared:
            wanted[doc_id] = -2 * shared / both
    found = {}
    for r in licenses.licence_passages(documents(spark, rows)).collect():
        found.setdefault(r.doc_id, []).append(r.dice)
    assert found.keys() == wanted.keys() and 20 < len(found) < 80
    assert all(wanted[i] in found[i] for i in wanted)


def test_archives_give_back_every_page(spark):
    long = "<p>" + "x" * 200
    rows = [(5, "http://a/1", long), (3, "http://a/2\r\nX: 1", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "é" * 60)]
    found = {r.page_id: r for r in archives.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if i in (3, 5, 9, 1, 2)} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None)}
    for page_id, url, html in rows:
        data = (html or "").encode()
        assert (found[page_id].url, found[page_id].payload_bytes) == (url, len(data))
        assert found[page_id].payload_digest == hashlib.sha256(data).hexdigest()


def test_packages_of_other_writers_are_read(spark, tmp_path):
    """Several archives and indexes, index lines with key and time, uncompressed records, and digests of another kind."""
    def record(kind, url, body, extra=""):
        http = f"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n{body}"
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-target-uri: {url}\r\nWARC-Record-ID: <urn:uuid:{url[-1]}>\r\n{extra}"
                f"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n").encode()

    one = [gzip.compress(record("response", f"http://a/{i}", f"<p>{i}")) for i in range(3)]
    two = [record("response", "http://b/7", "plain"), record("revisit", "http://b/8", "", "WARC-Refers-To: <urn:uuid:7>\r\n")]
    places = [(name, sum(map(len, parts[:i])), len(part)) for name, parts in (("a.warc.gz", one), ("b.warc", two)) for i, part in enumerate(parts)]
    lines = [f'com,x)/{{{i} 20240101000000 ' + json.dumps({"filename": name, "offset": str(at), "length": str(size)})
             for i, (name, at, size) in enumerate(places)]
    with zipfile.ZipFile(tmp_path / "made.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(one))
        package.writestr("archive/b.warc", b"".join(two))
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(["!meta {}", *lines[3:1:-1], ""]).encode()))
        package.writestr("indexes/more.cdxj", "\n".join(lines[:2] + lines[4:]))
        package.writestr("indexes/index.idx", "not an index of records")
    found = archives.read_archives(spark.createDataFrame([("made.wacz",)], "package string"), str(tmp_path)).collect()
    assert {(r.url, r.record_type, r.payload and bytes(r.payload), r.page_id) for r in found} == {
        *((f"http://a/{i}", "response", f"<p>{i}".encode(), None) for i in range(3)),
        ("http://b/7", "response", b"plain", None), ("http://b/8", "revisit", None, None)}
    assert {r.payload_digest for r in found if r.url == "http://b/7"} == {hashlib.sha256(b"plain").hexdigest()}
    assert {(r.record_id, r.refers_to_record) for r in found if r.url == "http://b/8"} == {("<urn:uuid:8>", "<urn:uuid:7>")}


def test_zip64_members_are_found(tmp_path):
    path = os.path.join(tmp_path, "big.zip")
    with zipfile.ZipFile(path, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"12345")
        package.writestr("b", b"6789")
    with pa.OSFile(path) as file:
        members = archives.read_members(file)
        assert {name: file.read_at(m.size, m.start) for name, m in members.items()} == {"a": b"12345", "b": b"6789"}
    assert archives._wide_values(b"\x01\x00\x10\x00" + (7).to_bytes(8, "little") + (8).to_bytes(8, "little"), 5, 0xFFFFFFFF, 0xFFFFFFFF) == (5, 7, 8)


def test_url_rules_and_templates(spark):
    rules = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "shop.com", "/ads/")]
    rows = [(1, "http://X.Example.NET/en/1"), (2, "http://a.net/x?y#z"), (3, None), (4, "no scheme"), (5, "http://net/"), (6, "http://internet/a")]
    rows += [(100 + i, f"http://shop.com/ads/{i}") for i in range(40)] + [(200 + i, f"http://shop.com/blog/{i}") for i in range(40)]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert {i: (found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(1, 7)} == {
        1: ("x.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.net", "/x", "net/", "block"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("net", "/", "net/", "block"), 6: ("internet", "/a", None, "allow")}
    assert found[110].template == "/ads/*" and found[210].verdict == "allow"


def test_unlabelled_pages_are_judged_like_their_surroundings(spark):
    rules = [urls.Rule("block", "shop.com", "/a/ads/"), urls.Rule("allow", "shop.com", "/a/help/"), urls.Rule("block", "spam.com", "/de/")]
    paths = {"shop.com/a/ads/x": 90, "shop.com/a/help/x": 90, "shop.com/a/news": 9, "spam.com/de/x": 90, "spam.com/en/x": 9, "good.com/en/x": 9}
    rows = [(f"http://{path}{i}",) for path, n in paths.items() for i in range(n)]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    found = {(r.host, r.path.rstrip("0123456789"), r.verdict) for r in urls.judge(pages, rules).where("rule is null").collect()}
    assert found == {("shop.com", "/a/news", "allow"), ("spam.com", "/en/x", "block"), ("good.com", "/en/x", "allow")}
    deep = {r.template for r in urls.judge(pages, rules).where("host = 'shop.com'").collect()}
    assert {"/*/ads/*", "/*/help/*"} <= deep or {"/a/ads/*", "/a/help/*"} <= deep


@pytest.mark.parametrize("block", [4096, 7])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", block)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(80)] + [(100 + i, [1.0, 1.0, 0.0, 0.0]) for i in range(40)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan"), 0.0, 0.0, 0.0]), (903, [float("inf"), 0.0, 0.0, 0.0])]
    table = nearest.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()}
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected


def test_top_k_of_ids_in_several_rows(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randint(-900, 900)) for _ in range(3)]) for i in range(300)]
    rows += [rows[0]] * 14 + [rows[1], (2, [-500.0, 800.0, 100.0]), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.top_k(table, F.col("vec_id") < 4, 5).collect()}
    expected = {}
    for q in range(4):
        own = [v for i, v in rows if i == q]
        best = sorted((-max(int(np.dot(v, w)) for w in own), i) for i, v in rows if i != q)[:5]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected


def test_scores_beat_word_frequencies_on_held_out_texts(spark, odd_rows):
    rows = odd_rows + [(1000 + i, prose(3000 + i, "de" if i % 2 else "en"), None, None) for i in range(300)]
    found = maxent.score_documents(documents(spark, rows), F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(rows)
    counts = Counter(w for i, text, *_ in rows if i % 5 for w in [*(text or "").encode().lower().split(), None])
    texts = {row[0]: [*(row[1] or "").encode().lower().split(), None] for row in rows}
    total = sum(counts.values())
    for r in found:
        tokens = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    held = [r for r in found if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = documents(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [packing.pack_documents(docs), simhash.near_duplicates(docs), quality.quality_verdicts(docs), quality.keep_good_documents(docs),
               language.predict(docs, language.fit(docs), F.col("doc_id")), pieces.encode_texts(docs, "doc_id"), licenses.licence_notices(docs),
               archives.archive_round_trip(pages), urls.judge(pages, []), nearest.top_k(nearest.integer_vectors(vectors), F.lit(True)),
               maxent.score_documents(docs, F.lit(False))]
    assert [df.count() for df in results] == [0] * len(results)


def test_word_ids_equal_the_tokenizer_for_letters_that_grow_in_lower_case():
    from tokenizers import Tokenizer

    text = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, words = Tokenizer.from_str(text), packing.WordIds(text)
    rng = random.Random(8)
    letters = "abcXYZéÉßẞİıŁłÅŸŽžǅǆŉ.,!'-1"
    samples = ["İstanbul", "DİYARBAKIR!"] + ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3000)]
    for word in samples:
        assert np.frombuffer(words.encode(word.encode()), np.uint32).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_language_sample_takes_the_lowest_hashes(spark):
    rows = [(i % 900, "en" if i % 3 else "de") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string")
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).distinct().collect()}
    found = sorted((r.lang, r.doc_id) for r in language._lowest_hashes(docs, 50).collect())
    assert found == sorted((lang, doc) for lang in ("de", "en") for doc in sorted((d for d, other in rows if other == lang), key=lambda d: (hashes[d], d))[:50])


def test_tables_with_large_rows_are_stored_in_small_files(spark):
    rows = stored(spark.range(9).coalesce(1), "large-rows", rows_per_file=4)
    assert sorted(r[0] for r in rows.groupBy(F.input_file_name()).count().select("count").collect()) == [1, 4, 4]
    assert sorted(r.id for r in rows.collect()) == list(range(9))
