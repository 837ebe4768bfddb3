"""Conversation repair, hard negatives and near-duplicate vectors against brute force, on rows made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapak.llm import conversations, cosine, negatives

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Cost, letters and role initials of the best repair, by trying out every path up to the best cost known."""
    best = (4 * len(turns), "D" * len(turns), "")

    def walk(at, cost, letters, roles):
        nonlocal best
        if cost > best[0] or not SOUND.fullmatch(roles) and not any(SOUND.fullmatch(roles + more) for more in ("a", "ua")):
            return
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, letters, roles))
        for role in "ua":
            walk(at, cost + 3, letters + "I", roles + role)
        if at < len(turns):
            role, fault = turns[at]
            extra = 3 if fault == 1 else 0
            walk(at + 1, cost + 4, letters + "D", roles)
            if fault < 2:
                walk(at + 1, cost + extra, letters + "K", roles + role)
                for other in "ua":
                    walk(at + 1, cost + extra + 3, letters + "R", roles + other)

    walk(0, 0, "", "")
    return best


def test_cheapest_edits_equal_trying_out_every_path():
    rng = random.Random(1)
    samples = [list(zip(roles, [0] * n)) for n in range(5) for roles in itertools.product("suax", repeat=n)]
    samples += [[(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(3, 6))] for _ in range(150)]
    for turns in samples:
        cost, letters, _ = cheapest(turns)
        assert conversations.cheapest_edits(bytes(4 * "suax".index(role) + fault for role, fault in turns)) == (cost, letters), turns


def test_pieces_of_long_conversations_give_the_same_repair():
    rng = random.Random(2)
    for _ in range(300):
        turns = bytes(rng.choice([4, 8, 4 * rng.randrange(4) + rng.randrange(4)]) if rng.random() < 0.12 else 4 + 4 * (i % 2) for i in range(60))
        assert conversations.cheapest_edits(turns) == conversations._search(turns, conversations.START, False)


def expected_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    turns, seen, counts = [], set(), [0, 0, 0, 0]
    for _, role, text in rows:
        inner = text.strip(" \t\n\x0b\x0c\r")
        fault = 3 if not inner else 2 if (role, text) in seen else 0 if inner[-1] in ".!?" else 1
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "x", fault))
    cost, letters, roles = cheapest(turns)
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines, left, due = [], iter(rows), iter(roles)
    for letter in letters:
        row = None if letter == "I" else next(left)
        if letter != "D":
            role = {"u": "user", "a": "assistant", "s": "system"}[next(due)]
            lines.append(f"{row[1] if letter == 'K' else role}:{row[2] if row else ''}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts[3], counts[2], counts[1], illegal, cost, letters, digest


def test_reports_of_conversations(spark):
    """Chats with faults of every kind; their texts are made up."""
    rng, chats = random.Random(3), {}
    for key in range(60):
        chats[key] = [(n, rng.choice(["user", "assistant", "user" if n % 2 else "assistant", "system", "tool"]),
                       rng.choice(["Yes.", "No!", " ", "Why", f"Text {n}.\n", "é?"])) for n in range(rng.randint(1, 7)) if rng.random() < 0.9]
    chats[100] = [(None, "user", "First."), (5, "assistant", "x " * 50_000 + "."), (9, "user", "Last?"), (10, "assistant", "")]
    rows = [(key, *row, "other") for key, turns in chats.items() for row in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    everyone = spark.createDataFrame([(key,) for key in [*chats, 200]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_reports(table, everyone).collect()}
    assert found == {**{key: expected_report(turns) for key, turns in chats.items()}, 200: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    turns = conversations.repaired_turns(table).where("edit <> 'D'").orderBy("conv_id", "step").collect()
    for key in chats:
        mine = [r for r in turns if r.conv_id == key]
        assert SOUND.fullmatch("".join(r.role[0] for r in mine))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in mine).encode()).hexdigest() == found[key][-1]


def test_turns_with_missing_values(spark):
    rows = [(1, None, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, None, None, "Hi.")]
    found = {r.conv_id: r for r in conversations.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].blank, found[1].duplicate, found[1].cost, found[1].audit) == (1, 1, 11, "DKDI")
    assert (found[None].cost, found[None].audit) == (6, "RR") and len(found) == 2


@pytest.fixture(scope="module")
def vectors():
    """Clusters, copies, ties and unusable vectors."""
    rng = np.random.default_rng(4)
    rows = []
    for middle in rng.standard_normal((6, 12)):
        rows += [(middle + rng.standard_normal(12) * 0.16 * rng.random(), int(rng.integers(3))) for _ in range(40)]
    rows += [(rng.standard_normal(12), int(rng.integers(3))) for _ in range(100)] + [(np.ones(12) / 3, 1)] * 25
    rows = [(i, (x / np.linalg.norm(x)).tolist(), label) for i, (x, label) in enumerate(rows)]
    flat = [0.5] * 12
    odd = [(900, None, 1), (901, [None] + flat[1:], 1), (902, [float("nan")] + flat[1:], 1), (903, [float("inf")] + flat[1:], 1), (904, flat, None),
           (905, [0.0] * 12, 1), (906, [], 1)]
    return rows, odd


SCHEMA = "vec_id long, embedding array<double>, label int, n long, v string, key string"


def vector_table(spark, rows):
    return spark.createDataFrame([(*row, 7, "x", "y") for row in rows], SCHEMA)


@pytest.mark.parametrize("block", [65_536, 50])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, vectors, block):
    monkeypatch.setattr(negatives, "FRAGMENT", block)
    monkeypatch.setattr(negatives, "BATCH", block)
    rows, odd = vectors
    found = {tuple(r) for r in negatives.hard_negatives(vector_table(spark, rows + rows[:3] + odd[:5]), F.col("vec_id") % 5 == 0).collect()}
    whole = {i: (np.floor(np.array(x) * 256).astype(int), label) for i, x, label in rows}
    expected = set()
    for anchor, (q, label) in whole.items():
        if anchor % 5:
            continue
        scores = sorted((-int(q @ x), i, other) for i, (x, other) in whole.items() if i != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 50 * -high <= 100 * -s[0] <= 95 * -high][:3]
            expected |= {(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    assert found == expected and len(found) > 300


@pytest.mark.parametrize("block", [2000, 16])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, vectors, block):
    monkeypatch.setattr(cosine, "BLOCK", block)
    rows, odd = vectors
    rows = [*rows, (950, [1e200 * x for x in rows[0][1]], rows[0][2]), (951, [1e-200 * x for x in rows[1][1]], rows[1][2])]
    found = {r.vec_id: tuple(r)[1:] for r in cosine.near_duplicate_vectors(vector_table(spark, rows + odd)).collect()}
    x = np.array([np.array(r[1]) / np.abs(r[1]).max() for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(near, root, len(rows)).min(1)
    for i, row in enumerate(rows):
        assert found[row[0]] == (near[i].sum() - 1, rows[root[i]][0], root[i] == i)
    assert near.sum() > 2 * len(rows)
    assert all(found[row[0]] == (0, row[0], True) for row in odd)


def test_vectors_of_repeated_and_missing_ids(spark):
    rows = [(3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (5, [1.0], 1)]
    found = cosine.near_duplicate_vectors(vector_table(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found) == [(0, 3, 3), (3, 3, 3), (3, 3, 3), (5, 3, 3)]


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    empty = vector_table(spark, [])
    results = [conversations.repair_reports(turns), conversations.repaired_turns(turns), negatives.hard_negatives(empty, F.lit(True)),
               cosine.near_duplicate_vectors(empty)]
    assert [df.count() for df in results] == [0] * 4
