"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts, learned from labelled documents. A
tree predicts each next byte of a word from the longest context it knows and
passes on, at the price of an escape, to a shorter one for a byte it has not
seen there. The sum is the exact number of bits in which that language would
encode the text under its frozen counts; the language with the shortest code
wins. Contexts start at the beginning of a word, so a word costs the same
wherever it stands, and each task computes a word only once.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.common import Numbers, as_bytes

#: Longest context in bytes.
ORDER = 4
#: Labelled documents per language that the trees are fitted on; those with the smallest id hashes.
SAMPLE = 2000
#: Distinct words whose costs one worker remembers between batches.
WORDS_KEPT = 500_000
#: Signs that often stand around a word.
SIGNS = b".,;:!?$%&*#|()\"'"
#: Evidence that counts for the score, in bytes of letters; without it the score of any long text is 1.
SCORED_BYTES = 60
UNKNOWN = "und"


def letters_of(word: bytes) -> bytes:
    """The letters of a word in lower case, as UTF-8."""
    bare = word.strip(SIGNS)
    if bare.isalpha():
        return bare.lower()
    return "".join([c for c in word.decode().lower() if c.isalpha()]).encode()


def _grams(word: bytes) -> Iterator[bytes]:
    """Every byte of a word and the space after it, each with its context in front."""
    marked = b" " + word + b" "
    return (marked[max(0, i - ORDER):i + 1] for i in range(1, len(marked)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            words[lang].update(text.split())
    for lang, counted in words.items():
        grams = Counter()
        for word, n in counted.items():
            if letters := letters_of(word):
                for gram in _grams(letters):
                    grams[gram] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams)), pa.array(list(grams), pa.binary()), pa.array(list(grams.values()), pa.int64())],
            ["lang", "gram", "n"])


class ContextTrees:
    """Code lengths in bits for all languages at once.

    ``bits[row]`` holds one number per language. ``seen`` has the row of every
    context with a byte that some language saw after it; ``escapes`` has the row
    of every context, for bytes that no language saw there.
    """

    def __init__(self, counts: dict[str, dict[bytes, int]]):
        self.languages = sorted(counts)
        trees = []
        for lang in self.languages:
            tree: dict[bytes, Counter] = defaultdict(Counter)
            for gram, n in counts[lang].items():
                for start in range(len(gram)):
                    tree[gram[start:-1]][gram[-1]] += n
            trees.append(tree)
        contexts = sorted(set().union(*trees), key=len)
        self.seen, self.escapes, rows = {}, {}, []
        for context in contexts:
            stats = [(tree.get(context), context) for tree in trees]
            escape = [math.log2((sum(s.values()) + len(s)) / len(s)) if s else 0.0 for s, _ in stats]
            self.escapes[context] = len(rows)
            rows.append(escape)
            for byte in set().union(*[s for s, _ in stats if s]):
                shorter = self._shorter(rows, context, byte)
                self.seen[context + bytes([byte])] = len(rows)
                rows.append([math.log2((sum(s.values()) + len(s)) / s[byte]) if s and byte in s else escape[i] + shorter[i]
                             for i, (s, _) in enumerate(stats)])
        self.known = Numbers()
        self.costs = np.zeros((0, len(trees) + 1))
        self.bits = np.array(rows or [[0.0] * len(trees)], dtype=np.float32)

    def _shorter(self, rows: list[list[float]], context: bytes, byte: int) -> list[float]:
        total = [0.0] * len(self.languages)
        for start in range(1, len(context) + 1):
            row = self.seen.get(context[start:] + bytes([byte]))
            if row is not None:
                return [a + b for a, b in zip(total, rows[row])]
            if context[start:] in self.escapes:
                total = [a + b for a, b in zip(total, rows[self.escapes[context[start:]]])]
        return [a + 8.0 for a in total]

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Per word of letters: the bits that each language needs for it."""
        seen, escapes = self.seen.get, self.escapes.get
        rows, starts, rest = [], [], []
        for letters in words:
            starts.append(len(rows))
            unseen = 0
            for gram in _grams(letters):
                for start in range(len(gram)):
                    row = seen(gram[start:])
                    if row is not None:
                        rows.append(row)
                        break
                    row = escapes(gram[start:-1])
                    if row is not None:
                        rows.append(row)
                else:
                    unseen += 8
            rest.append(unseen)
        if not rows:
            return np.zeros((len(words), len(self.languages)))
        return np.add.reduceat(self.bits[rows].astype(np.float64), starts) + np.array(rest)[:, None]

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the bits that each language needs, and last the bytes of its letters."""
        known = self.known
        before = len(known)
        held = [np.fromiter(map(known.__getitem__, words), dtype=np.int32, count=len(words)) for words in map(bytes.split, texts)]
        fresh = list(itertools.islice(known, before, None))
        letters = [letters_of(word) for word in fresh]
        spelled = list(dict.fromkeys(x for x in letters if x))
        place = {word: i for i, word in enumerate(spelled)}
        costs = np.zeros((len(spelled) + 1, len(self.languages) + 1))
        costs[:-1, :-1] = self.word_bits(spelled)
        costs[:-1, -1] = [len(word) for word in spelled]
        self.costs = np.concatenate([self.costs, costs[[place.get(x, -1) for x in letters]]]) if fresh else self.costs
        sums = np.array([self.costs[rows].sum(0) for rows in held]).reshape(len(texts), -1)
        if len(known) > WORDS_KEPT:
            known.clear()
            self.costs = self.costs[:0]
        return sums


def _lowest_hashes(labelled: DataFrame, sample: int) -> DataFrame:
    """The ``sample`` rows (doc_id, lang) of each language whose ids have the lowest hashes.

    Counts by range of hashes tell which ranges the sample can come from, so only
    about as many rows as are wanted get sorted.
    """
    hashed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).withColumn("range", F.shiftright("hash", 48))
    lower = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashed.groupBy("lang", "range").agg(F.count("*").alias("n")).withColumn("lower", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    candidates = hashed.join(ranges.where(F.col("lower") < sample).select("lang", "range"), ["lang", "range"], "left_semi")
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)


def fit(docs: DataFrame, sample: int = SAMPLE) -> ContextTrees:
    """Context trees from labelled (doc_id, text, lang) rows, ``sample`` documents per language."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = _lowest_hashes(usable, sample)
    # At most ``sample`` ids per language, so the ids can be sent to every task.
    texts = usable.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")
    grams = texts.select("lang", "text").mapInArrow(_count_grams, "lang string, gram binary, n long")
    counts: dict[str, dict[bytes, int]] = defaultdict(dict)
    for row in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts[row["lang"]][bytes(row["gram"])] = row["n"]
    return ContextTrees(counts)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            picked, scores = [], []
            for *bits, letters in trees.text_bits([text or b"" for text in as_bytes(batch.column(0))]).tolist():
                if not bits or not letters:
                    picked.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                least = min(bits)
                scale = min(1.0, SCORED_BYTES / letters)
                picked.append(trees.languages[bits.index(least)])
                scores.append(1 / sum(2 ** ((least - x) * scale) for x in bits))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(picked, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, trees: ContextTrees, *keep: Column) -> DataFrame:
    """``keep`` columns of every document with ``lang_pred`` and ``score`` (0 to 1).

    A text that is missing or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from. Ties go to the first language
    in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    rows = docs.select(F.col("text").alias("_judged"), *keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_score(shared), f"{fields}, lang_pred string, score double")
