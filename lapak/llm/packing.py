"""Pack tokenized documents into as few fixed-length training sequences as possible.

How many sequences are needed depends only on how often each length occurs, and
there are at most ``capacity`` different lengths. So the packing is worked out
on the table of length counts by bin completion (``plan_fillings``), and the
pieces themselves are placed by Spark: the r-th piece of a length takes the r-th
place that the plan holds for that length. The work on the counts is the same
for a thousand documents and for a trillion.

Bin completion fills one sequence at a time around the longest piece left. The
candidates are the undominated fillings: sets of pieces that fit beside it and
in which no piece could be swapped for a longer one. A filling is repeated as
often as the counts allow. Branches whose wasted space already rules out beating
the best packing so far are cut; the first such packing comes from best fit.
"""

from __future__ import annotations

import bisect
import functools
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.common import as_bytes, stored, tokenizer_file

#: Distinct words whose ids one task remembers; beyond that it starts over.
WORDS_KEPT = 400_000
PIECES = ("doc_id long, piece int, start long, length int, ids_crc32 long, part int, local_rank long")


# ---- the plan over length counts -------------------------------------------------

def fillings(lengths: list[int], counts: dict[int, int], gap: int, most: int, steps: int = 400) -> list[tuple[int, ...]]:
    """Undominated sets of pieces that fit into ``gap``, those with the least waste first.

    ``lengths`` holds the lengths with a count, ascending. Longer pieces are tried
    first. The search ends at ``most`` gapless fillings or after ``steps`` partial ones.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    left = [steps]
    perfect = [0]

    def undominated(chosen: list[int], slack: int) -> bool:
        for size in set(chosen):
            at = bisect.bisect_right(lengths, size)
            while at < len(lengths) and lengths[at] <= size + slack:
                if counts[lengths[at]] > chosen.count(lengths[at]):
                    return False
                at += 1
        return True

    def extend(chosen: list[int], room: int, longest: int) -> None:
        if left[0] <= 0 or perfect[0] >= most:
            return
        left[0] -= 1
        at = bisect.bisect_right(lengths, min(room, longest)) - 1
        grew = False
        while at >= 0 and left[0] > 0 and perfect[0] < most:
            size = lengths[at]
            if counts[size] > chosen.count(size):
                grew = True
                chosen.append(size)
                extend(chosen, room - size, size)
                chosen.pop()
            at -= 1
        if not grew and undominated(chosen, room):
            found.append((room, tuple(chosen)))
            perfect[0] += room == 0

    extend([], gap, gap)
    if not found:
        chosen, room = [], gap
        while (at := bisect.bisect_right(lengths, room) - 1) >= 0:
            while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
                at -= 1
            if at < 0:
                break
            chosen.append(lengths[at])
            room -= lengths[at]
        found.append((room, tuple(chosen)))
    return [filling for _, filling in sorted(found, key=lambda x: (x[0], len(x[1])))[:most]]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over length counts: (lengths of one sequence, number of such sequences)."""
    room: dict[int, dict[tuple[int, ...], int]] = {}
    free: list[int] = []

    def put(filling: tuple[int, ...], times: int) -> None:
        left = capacity - sum(filling)
        if left not in room:
            room[left] = {}
            bisect.insort(free, left)
        room[left][filling] = room[left].get(filling, 0) + times

    for size in sorted(counts, reverse=True):
        todo = counts[size]
        while todo:
            at = bisect.bisect_left(free, size)
            if at == len(free):
                each = capacity // size
                if todo >= each:
                    put((size,) * each, todo // each)
                    todo %= each
                if todo:
                    put((size,) * todo, 1)
                    todo = 0
                continue
            left = free[at]
            filling, times = room[left].popitem()
            if not room[left]:
                del room[left]
                free.pop(at)
            used = min(times, todo)
            if times > used:
                put(filling, times - used)
            put((*filling, size), used)
            todo -= used
    return [(filling, times) for fills in room.values() for filling, times in fills.items()]


def plan_fillings(counts: dict[int, int], capacity: int, nodes: int = 10_000, branches: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, covering every piece exactly once.

    ``nodes`` bounds the branch and bound; the best packing found by then is
    returned, and it is never worse than best fit.
    """
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    total = sum(size * n for size, n in counts.items())
    bound = max(-(-total // capacity), sum(n for size, n in counts.items() if 2 * size > capacity))
    if fewest <= bound:
        return best

    left = {size: n for size, n in counts.items() if n}
    lengths = sorted(left)
    path: list[tuple[tuple[int, ...], int]] = []
    used = wasted = 0

    def take(filling: tuple[int, ...], times: int, sign: int) -> None:
        for size in filling:
            before = left.get(size, 0)
            left[size] = before - sign * times
            if sign > 0 and left[size] == 0:
                del lengths[bisect.bisect_left(lengths, size)]
            elif sign < 0 and before == 0:
                bisect.insort(lengths, size)

    def options() -> Iterator[tuple[tuple[int, ...], int]]:
        longest = lengths[-1]
        left[longest] -= 1
        if not left[longest]:
            lengths.pop()
        found = fillings(lengths, left, capacity - longest, branches)
        if not left[longest]:
            lengths.append(longest)
        left[longest] += 1
        for rest in found:
            filling = (longest, *rest)
            yield filling, min(left[size] // filling.count(size) for size in set(filling))

    stack = [options()] if lengths else []
    while stack and nodes > 0 and fewest > bound:
        nodes -= 1
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if path:
                filling, times = path.pop()
                take(filling, times, -1)
                used -= times
                wasted -= times * (capacity - sum(filling))
            continue
        filling, times = step
        waste = times * (capacity - sum(filling))
        if -(-(total + wasted + waste) // capacity) >= fewest:
            continue
        take(filling, times, 1)
        path.append(step)
        used += times
        wasted += waste
        if lengths:
            stack.append(options())
            continue
        fewest, best = used, list(path)
        path.pop()
        take(filling, times, -1)
        used -= times
        wasted -= waste
    return best


# ---- tokenizing and placing ------------------------------------------------------

def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


#: Signs that often end a word; they are tokens of their own.
SIGNS = ".,;:!?$%&*#|()"
BYTES = _byte_letters()


class WordIds:
    """Token ids of single words as little-endian 32-bit data, remembered between batches.

    No token spans white space, so a text's ids are its words' ids in a row. A
    word of Latin letters goes straight to the merge table, which saves most of
    the time; any other word goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _add(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(SIGNS)
        # A letter may turn into a letter and a mark in lower case, which the tokenizer splits.
        lower = letters.lower()
        if letters.isalpha() and lower.isalpha() and max(letters + lower) < "\u0250":
            key = lower.encode()
            ids = self.known.get(key)
            if ids is None:
                symbols = key.decode() if key.isascii() else "".join([BYTES[b] for b in key])
                ids = self.known[key] = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
            if len(letters) < len(text):
                signs = word[len(letters.encode()):]
                ids += self.known.get(signs) or self.known.setdefault(signs, self._encode(signs.decode()))
        else:
            ids = self._encode(text)
        self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known, add = self.known.get, self._add
        return b"".join([known(word) or add(word) for word in text.split()])


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def _cut(tokenizer_json: str, capacity: int, end_id: int):
    """A function for ``mapInArrow`` that turns (doc_id, text) rows into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json)
        end = np.uint32(end_id).tobytes()
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            out = ([], [], [], [], [])
            ids = batch.column(0).to_pylist()
            for doc_id, text in zip(ids, as_bytes(batch.column(1))):
                data = words.encode(text or b"") + end
                size = len(data) // 4
                for piece, start in enumerate(range(0, size, capacity)):
                    length = min(capacity, size - start)
                    for column, value in zip(out, (doc_id, piece, start, length, zlib.crc32(data[4 * start:4 * (start + length)]))):
                        column.append(value)
            ranks = np.empty(len(out[3]), dtype=np.int64)
            for at, length in enumerate(out[3]):
                ranks[at] = seen[length]
                seen[length] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(values, type=kind) for values, kind in zip(out, types)]
            columns += [pa.array(np.full(len(ranks), part, dtype=np.int32)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "local_rank"])

    return run


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan's places as sorted arrays: for each run of equal places its length and first rank, sequence and offset."""
    rows, taken, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return (table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def _place(plan: list[tuple[tuple[int, ...], int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequence, offset = _places(plan)
        for batch in batches:
            length = batch.column(3).to_numpy().astype(np.int64)
            rank = batch.column(5).to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            columns = [*batch.columns[:3], pa.array(length), batch.column(4),
                       pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer_path: str | None = None) -> DataFrame:
    """Place every document of (doc_id, text) in sequences of at most ``capacity`` tokens.

    A document is its words' ids and then ``end_id``; a missing or empty text is
    just ``end_id``. Only documents longer than ``capacity`` are cut. Rows that
    repeat an id are packed as documents of their own, and other columns are
    ignored. Returns one row per piece with its CRC-32 and its place:
    ``sequence_id`` and ``offset``.
    """
    tokenizer_json = tokenizer_file("word_bpe_49k.json", tokenizer_path).decode()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(rows.mapInArrow(_cut(tokenizer_json, capacity, end_id), PIECES), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = stored(per_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_fillings(counts, capacity)
    ranked = pieces.join(per_part.select("part", "length", "before"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("local_rank")).alias("rank"))
    return ranked.mapInArrow(_place(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
