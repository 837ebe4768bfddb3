"""Find near-duplicate documents by SimHash fingerprints and anchor points of a covering code.

Two documents are linked when their 64-bit fingerprints differ in at most three
bits; a component is what such links connect. Copies share a fingerprint, so the
search runs over distinct fingerprints only.

Search: if two fingerprints differ in at most three bits, then one of their two
32-bit halves differs in at most one. On 31 bits of a half the anchors are the
codewords of the perfect Hamming code, whose covering radius is one: every value
lies within one bit of an anchor. A value is sent to all anchors within covering
radius plus threshold, two bits, which are 16 at most. Two values that differ in
at most one bit therefore meet at an anchor, where whole fingerprints are
compared. There are 2^27 anchors, so a group stays small at any table size; a
group that is dense all the same is cut into blocks, and every pair of blocks is
compared by a task of its own. Each comparison returns a spanning forest of its
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.common import as_bytes, stored

SEED = 42
#: Fingerprints that one comparison holds at most from each of its two blocks.
BLOCK = 4000
BIT_TABLE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


# ---- fingerprints ----------------------------------------------------------------

def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxh64_intdigest(joined, SEED)], dtype=np.uint64)
    else:
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes + 1) - 1
        spans = zip((ends - sizes).tolist(), ends[shingle - 1:].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BIT_TABLE
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones.ravel() > len(hashes)))


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text or b"", shingle) for text in as_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


# ---- links between fingerprints --------------------------------------------------

def _syndromes(values: np.ndarray) -> np.ndarray:
    """Of 31-bit values: the xor of the positions (1 to 31) of their set bits; zero for a codeword."""
    out = np.zeros(len(values), dtype=np.int64)
    for bit in range(31):
        out ^= ((values >> bit) & 1) * (bit + 1)
    return out


def _pairs_by_syndrome() -> np.ndarray:
    """For each syndrome s: the bit masks that lead from a value to its anchors within two bits."""
    table = np.full((32, 16), -1, dtype=np.int64)
    table[0, 0] = 0
    for s in range(1, 32):
        masks = [1 << (s - 1)] + [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        table[s, :len(masks)] = masks
    return table


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = _pairs_by_syndrome()
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for half in (0, 1):
            part = (prints >> (32 * half)) & 0x7FFFFFFF
            steps = masks[_syndromes(part)]
            row, at = np.nonzero(steps >= 0)
            anchor = (part[row] ^ steps[row, at]) | (half << 32)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[row])], ["anchor", "print"])


def _forest(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first member) of the components within each group; equal groups are adjacent."""
    n = len(group)
    ends = np.searchsorted(group, group, side="right") if n else group
    root = np.arange(n)
    alive, step = np.arange(n), 1

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    while len(alive := alive[alive + step < ends[alive]]):
        near = alive[np.bitwise_count((prints[alive] ^ prints[alive + step]).view(np.uint64)) <= distance]
        near = near[root[near] != root[near + step]]
        if len(near):
            for i in near.tolist():
                a, b = find(i), find(i + step)
                root[max(a, b)] = min(a, b)
            while not np.array_equal(up := root[root], root):
                root = up
        step += 1
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def _compare(distance: int):
    """For ``mapInArrow`` over rows sorted by group: link the fingerprints of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_group, held_print = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(group, prints):
            a, b = _forest(group, prints, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held_group = np.concatenate([held_group, batch.column(0).to_numpy()])
            held_print = np.concatenate([held_print, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(-(held_group != held_group[-1]).astype(np.int8), 0)) if len(held_group) else 0
            if whole:
                yield linked(held_group[:whole], held_print[:whole])
                held_group, held_print = held_group[whole:], held_print[whole:]
        yield linked(held_group, held_print)

    return run


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct 64-bit ``print``) that differ in at most ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("anchors are laid out for distances up to 3 bits")
    sent = prints.select("print").mapInArrow(_anchors, "anchor long, print long")
    dense = stored(sent.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "dense-anchors")
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = sent.join(dense, "anchor", "left").select("anchor", "print", blocks.alias("blocks")).select(
        "anchor", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    group = F.when((F.col("own") == 0) & (F.col("other") == 0), F.col("anchor")).otherwise(
        F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
    met = met.select(group.alias("group"), "print")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(distance), "a long, b long").distinct()


# ---- components ------------------------------------------------------------------

def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b): the smallest node that it is connected with, as (node, root).

    Alternates two steps until nothing changes: link a node's larger neighbours
    to its smallest one, then its smaller neighbours. Links only ever move, so
    their number never grows, and the number of steps grows with its logarithm.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document of (doc_id, text): its fingerprint and the smallest doc_id of its component.

    A missing text counts as empty; texts without words have fingerprint zero and
    link like any other. Rows that repeat an id are all returned. A missing id
    stays missing and never names a component that has another id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(rows.mapInArrow(_fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = components(near_links(prints, distance))
    rooted = prints.join(found, prints["print"] == found["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("print", "component_id"), "components")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their component; columns as given.

    Rows that repeat an id with the same text count as one document.
    """
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").cast("long").eqNullSafe(F.col("_first")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
