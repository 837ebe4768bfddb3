"""Score documents with a hashed maximum-entropy language model.

The model predicts a token's class from the two tokens before it, and then the
token within its class. The most frequent words form classes of equal size, each
with a softmax of its own; all other words share one class, in which a word
counts by its smoothed frequency. Features are the word before, the word before
that, and both together, hashed to a fixed number of rows. A rare word counts as
a feature by its ending.

Training starts from word frequencies. Every task runs gradient updates over the
documents of its part, and Spark averages the resulting weights. Word counts
cover all training documents: each chunk of documents counts its own words, and
the counts meet in buckets by word hash, where a word has one entry per chunk
however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.llm.common import Numbers, as_bytes, stored

CLASSES, CLASS_WORDS = 32, 32
HEAD = CLASSES * CLASS_WORDS
#: Context ids: frequent words, endings of other words, and the start of a document.
ENDINGS = 1023
CONTEXTS = HEAD + ENDINGS + 1
START = CONTEXTS - 1
PAIRS = 8192
#: Tokens of a chunk, of a gradient step, and words counted in one bucket.
CHUNK_TOKENS, STEP_TOKENS, BUCKET_WORDS = 1_000_000, 16_384, 1_000_000
#: Rows of a stored file: a chunk takes about 10 MB, a chunk's counts of a bucket far less.
FILE_CHUNKS, FILE_COUNTS = 4, 512
RATE = 0.2
#: Stands for the end of a text; no word contains a space.
END = b" "
BLOCK = 65_536


# ---- chunks of tokenized documents -----------------------------------------------

CHUNK = ("chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary, "
         "hashes binary, endings binary, training binary")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_64_intdigest

    part, number = TaskContext.get().partitionId(), 0
    ids, held, rows, known, held_tokens = [], [], [], Numbers(), 0

    def chunk() -> pa.RecordBatch:
        tokens = np.concatenate(rows)
        sizes = [len(row) for row in rows]
        used = tokens[np.repeat(~np.array(held, dtype=bool), sizes)]
        hashes = np.array([xxh3_64_intdigest(word) for word in known], dtype=np.uint64)
        endings = np.array([xxh3_64_intdigest(word.strip(b".,;:!?")[-3:]) % ENDINGS for word in known], dtype=np.uint16)
        training = np.bincount(used, minlength=len(known)).astype(np.int32)
        names = [field.split()[0] for field in CHUNK.split(", ")]
        values = [(part << 32) + number, ids, held, sizes, tokens.tobytes(), hashes.tobytes(), endings.tobytes(), training.tobytes()]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
            words = [*(text or b"").lower().split(), END]
            row = np.fromiter(map(known.__getitem__, words), dtype=np.uint32, count=len(words))
            ids.append(doc_id)
            held.append(out)
            rows.append(row)
            held_tokens += len(row)
            if held_tokens >= CHUNK_TOKENS:
                yield chunk()
                number += 1
                ids, held, rows, known, held_tokens = [], [], [], Numbers(), 0
    if rows:
        yield chunk()


# ---- word counts over all training documents -------------------------------------

def _by_bucket(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, hashes, training in zip(*[column.to_pylist() for column in batch.columns]):
                hashes, training = np.frombuffer(hashes, np.uint64), np.frombuffer(training, np.int32)
                order = np.argsort(hashes % buckets, kind="stable")
                ends = np.cumsum(np.bincount((hashes % buckets).astype(np.int64), minlength=buckets))
                # Only buckets with a word of the chunk get a row, so there are never more rows than words.
                found = {i: part for i, part in enumerate(np.split(order, ends[:-1])) if len(part)}
                parts = list(found.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int32()), pa.array([chunk] * len(found), pa.int64()),
                     pa.array([hashes[p].tobytes() for p in parts], pa.binary()), pa.array([training[p].tobytes() for p in parts], pa.binary())],
                    ["bucket", "chunk", "hashes", "training"])

    return run


COUNTED = "bucket int, chunk long, counts binary, types long, total long, top array<struct<count: long, hash: long>>"


def _count_bucket(rows: pa.Table) -> pa.Table:
    """Training counts of a bucket's words, returned to every chunk in the order of its own words."""
    hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
    words, place = np.unique(np.concatenate(hashes), return_inverse=True)
    training = np.concatenate([np.frombuffer(x, np.int32) for x in rows["training"].to_pylist()])
    counts = np.bincount(place, weights=training, minlength=len(words)).astype(np.int64)
    each = np.split(counts[place], np.cumsum([len(x) for x in hashes])[:-1])
    most = np.lexsort((words, -counts))[:HEAD]
    top = [{"count": int(counts[i]), "hash": int(words[i].view(np.int64))} for i in most if counts[i]]
    rest = len(each) - 1
    return pa.table({
        "bucket": rows["bucket"], "chunk": rows["chunk"], "counts": pa.array([x.tobytes() for x in each], pa.binary()),
        "types": pa.array([int((counts > 0).sum())] + [0] * rest, pa.int64()),
        "total": pa.array([int(counts.sum())] + [0] * rest, pa.int64()),
        "top": pa.array([top] + [[]] * rest, pa.list_(pa.struct([("count", pa.int64()), ("hash", pa.int64())])))})


# ---- the model -------------------------------------------------------------------

@dataclass
class Model:
    """Weights and word frequencies. Class ``CLASSES`` holds all words that are not frequent."""
    hashes: np.ndarray
    class_bias: np.ndarray
    word_bias: np.ndarray
    rest_total: int
    total: int
    types: int
    weights: np.ndarray

    @staticmethod
    def parts(weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of the weights by feature: word before, word before that, both; and the word before within classes."""
        wide = CLASSES + 1
        a, b, c = CONTEXTS * wide, 2 * CONTEXTS * wide, (2 * CONTEXTS + PAIRS) * wide
        return (weights[:a].reshape(-1, wide), weights[a:b].reshape(-1, wide), weights[b:c].reshape(-1, wide),
                weights[c:].reshape(-1, CLASS_WORDS))

    SIZE = (2 * CONTEXTS + PAIRS) * (CLASSES + 1) + CONTEXTS * CLASSES * CLASS_WORDS

    @classmethod
    def start(cls, top: list[tuple[int, int]], total: int, types: int) -> Model:
        counts = np.zeros(HEAD)
        counts[:len(top)] = [count for count, _ in top]
        rest = total - int(counts.sum()) + types - len(top) + 1
        with np.errstate(divide="ignore", invalid="ignore"):
            by_class = np.append(counts.reshape(CLASSES, -1).sum(1), rest)
            word_bias = np.log(counts.reshape(CLASSES, -1) / by_class[:-1, None])
            class_bias = np.log(by_class / by_class.sum())
        low = np.float32(-1e9)
        return cls(np.array([h for _, h in top], dtype=np.int64), np.maximum(class_bias, low).astype(np.float32),
                   np.nan_to_num(word_bias, nan=low, neginf=low).astype(np.float32), rest, total, types,
                   np.zeros(cls.SIZE, dtype=np.float32))

    def features(self, tokens: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per token: its rank among frequent words (HEAD for others), and its three context rows."""
        order = np.argsort(self.hashes)
        ranked = self.hashes[order]
        at = np.minimum(np.searchsorted(ranked, hashes), max(0, len(ranked) - 1))
        found = ranked[at] == hashes if len(ranked) else np.zeros(len(hashes), dtype=bool)
        rank = np.where(found, order[at] if len(ranked) else 0, HEAD).astype(np.int32)
        context = np.where(found, rank, HEAD + endings.astype(np.int32))[tokens]
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        one = np.concatenate(([START], context[:-1]))
        one[starts] = START
        two = np.concatenate(([START], one[:-1]))
        two[starts] = START
        pair = (one.astype(np.int64) * 40_503 + two) * 2_654_435_761 >> 7
        return rank[tokens], one, two, pair % PAIRS

    def logits(self, weights: np.ndarray, rank: np.ndarray, one: np.ndarray, two: np.ndarray, pair: np.ndarray):
        """Logits of all classes; for the frequent tokens those of the words in their class; and where these stand."""
        by_one, by_two, by_pair, in_class = self.parts(weights)
        classes = by_one.take(one, axis=0)
        classes += by_two.take(two, axis=0)
        classes += by_pair.take(pair, axis=0)
        classes += self.class_bias
        head = np.flatnonzero(rank < HEAD)
        group = rank[head] // CLASS_WORDS
        row = group * CONTEXTS + one[head]
        words = in_class.take(row, axis=0)
        words += self.word_bias.take(group, axis=0)
        return classes, words, head, row

    def train(self, weights: np.ndarray, squares: np.ndarray, *features: np.ndarray) -> None:
        """One gradient step over some tokens."""
        rank, one, two, pair = features
        classes, words, head, row = self.logits(weights, *features)
        by_one, by_two, by_pair, in_class = zip(self.parts(weights), self.parts(squares))
        off = _excess(classes, np.minimum(rank // CLASS_WORDS, CLASSES))
        for (table, square), at in ((by_one, one), (by_two, two), (by_pair, pair)):
            _update(table, square, at, off)
        if len(head):
            _update(*in_class, row, _excess(words, rank[head] % CLASS_WORDS))

    def log_probability(self, *features: np.ndarray) -> np.ndarray:
        """Natural log probability per token; for words that are not frequent, of their class only."""
        rank = features[0]
        classes, words, head, _ = self.logits(self.weights, *features)
        out = _log_share(classes, np.minimum(rank // CLASS_WORDS, CLASSES)).astype(np.float64)
        out[head] += _log_share(words, rank[head] % CLASS_WORDS)
        return out


def _excess(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Softmax of each row, less one for the chosen column. Overwrites ``logits``."""
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    logits[np.arange(len(chosen)), chosen] -= 1
    return logits


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log softmax of each row at the chosen column. Overwrites ``logits``."""
    logits -= logits.max(1, keepdims=True)
    at = logits[np.arange(len(chosen)), chosen]
    return at - np.log(np.exp(logits, out=logits).sum(1))


def _update(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    # All row numbers fit 16 bits, which numpy sorts by radix.
    rows = rows.astype(np.uint16)
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    touched = ordered[starts].astype(np.int64)
    step = np.add.reduceat(gradient.take(order, axis=0), starts, axis=0)
    total = squares.take(touched, axis=0) + step * step
    squares[touched] = total
    table[touched] -= RATE * step / np.sqrt(total + np.float32(1e-6))


def _open(row: dict) -> tuple[np.ndarray, ...]:
    return (np.frombuffer(row["tokens"], np.uint32), np.array(row["sizes"]), np.frombuffer(row["hashes"], np.int64),
            np.frombuffer(row["endings"], np.uint16))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, steps = shared.value, 0
        weights, squares = model.weights.copy(), np.zeros_like(model.weights)
        for row in _rows(batches):
            features = model.features(*_open(row))
            used = np.flatnonzero(np.repeat(~np.array(row["held_out"], dtype=bool), row["sizes"]))
            for start in range(0, len(used), STEP_TOKENS):
                step = used[start:start + STEP_TOKENS]
                model.train(weights, squares, *[f[step] for f in features])
                steps += len(step)
        if steps:
            blocks = [weights[i:i + BLOCK] for i in range(0, len(weights), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                 pa.array([float(steps)] * len(blocks)), pa.array([(b * np.float32(steps)).tobytes() for b in blocks], pa.binary())],
                ["block", "part", "steps", "weights"])

    return run


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for row in _rows(batches):
        held = sums.setdefault(row["block"], [0.0, 0.0])
        held[0] += row["steps"]
        held[1] = held[1] + np.frombuffer(row["weights"], np.float32)
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([0] * len(sums), pa.int32()), pa.array([s for s, _ in sums.values()]),
             pa.array([w.astype(np.float32).tobytes() for _, w in sums.values()], pa.binary())], ["block", "part", "steps", "weights"])


WEIGHTS = "block int, part int, steps double, weights binary"


def _averaged(chunks: DataFrame, model: Model) -> np.ndarray:
    """Weights after training on every part of ``chunks``, averaged in two rounds of sums."""
    shared = chunks.sparkSession.sparkContext.broadcast(model)
    trained = chunks.select("held_out", "sizes", "tokens", "hashes", "endings").mapInArrow(_train(shared), WEIGHTS)
    some = trained.repartition("block", F.col("part") % 32).mapInArrow(_sum_blocks, WEIGHTS)
    weights = model.weights.copy()
    for row in some.repartition("block").mapInArrow(_sum_blocks, WEIGHTS).collect():
        start = row["block"] * BLOCK
        weights[start:start + BLOCK] = np.frombuffer(row["weights"], np.float32) / row["steps"]
    return weights


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _score(shared, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for row in _rows(batches):
            tokens, sizes, hashes, endings = _open(row)
            counts = np.zeros(len(hashes), dtype=np.int64)
            bucket = hashes.view(np.uint64) % buckets
            order, ends = np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
            parts = np.split(order, ends[:-1])
            for found in row["counted"]:
                counts[parts[found["bucket"]]] = np.frombuffer(found["counts"], np.int64)
            features = model.features(tokens, sizes, hashes, endings)
            logs = np.concatenate([model.log_probability(*[f[i:i + STEP_TOKENS] for f in features])
                                   for i in range(0, len(tokens), STEP_TOKENS)]) / np.log(10)
            smoothed = np.log10(counts + 1)[tokens]
            logs += np.where(features[0] == HEAD, smoothed - np.log10(model.rest_total), 0)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            columns = [row["doc_ids"], row["held_out"], sizes, np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
                       np.full(len(sizes), model.total), np.add.reduceat(smoothed, starts) - sizes * np.log10(model.total + model.types + 1),
                       np.add.reduceat(logs, starts)]
            kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in SCORES.split(", ")])

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text of (doc_id, text) under a model of the texts that are not ``held_out``.

    ``base_score`` is that of smoothed word frequencies alone. A missing or empty
    text is only its end token. Rows that repeat an id are scored each. Without
    training text every token is equally unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    chunks = stored(rows.mapInArrow(_chunks, CHUNK), "token-chunks", FILE_CHUNKS)
    words = chunks.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    buckets = words // 8 // BUCKET_WORDS + 1
    split = chunks.select("chunk", "hashes", "training").mapInArrow(_by_bucket(buckets), "bucket int, chunk long, hashes binary, training binary")
    counted = stored(split.groupBy("bucket").applyInArrow(_count_bucket, COUNTED), "word-counts", FILE_COUNTS)
    total, types = counted.agg(F.sum("total"), F.sum("types")).first()
    top = counted.select(F.explode("top").alias("t")).orderBy(F.desc("t.count"), "t.hash").limit(HEAD).collect()
    model = Model.start([(r["t"]["count"], r["t"]["hash"]) for r in top], total or 0, types or 0)
    model.weights = _averaged(chunks, model)
    per_chunk = counted.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts")).alias("counted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return chunks.drop("training").join(per_chunk, "chunk").mapInArrow(_score(shared, buckets), SCORES)
