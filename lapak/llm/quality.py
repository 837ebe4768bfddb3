"""Document quality rules: simple text counts, and lines that too many documents of a host repeat.

Menus, banners and notices recur across the pages of a host. Each line is
normalised and hashed, and the different documents of the host that hold it are
counted. Copies count once: first those with the same text, then, among the
documents with lines above the limits, those that are the same apart from such
lines; otherwise the text of a page that is copied under changing banners would
pass for a banner. Lines still above the limits are removed, and a document is
rejected when little of it remains.

All work is done by Spark expressions; each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.llm.common import SPACES, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A line is removed when it stands in more than LINE_DOCS documents of its host and more than LINE_SHARE of them.
LINE_DOCS, LINE_SHARE = 10, 0.005
#: A document is depleted when removal leaves less than this share of its characters.
LEFT_SHARE = 0.3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more."""
    def hashes(w):
        every = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))
        return F.slice(every, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))

    def repeated_at(h):
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return _let(placed, lambda e: F.array_sort(F.transform(
            F.filter(e, lambda x, k: (x["h"] == F.get(e, k - 1)["h"]) | (x["h"] == F.get(e, k + 1)["h"])), lambda x: x["i"])))

    def covered(p):
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return _let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        _let(repeated_at(h), covered)))


def _normalised(line: Column) -> Column:
    return F.translate(F.lower(F.btrim(line, F.lit(SPACES))), "123456789", "000000000")


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: the counts its base rules need and its lines' hashes and lengths."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_hash"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return rows.select(
        "doc_id", "host", "text_hash",
        _let(_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _let(lines, lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.transform(x, lambda y: F.struct(F.xxhash64(_normalised(y)).alias("h"), F.length(y).alias("chars"))).alias("lines"))).alias("l"),
    ).select("doc_id", "host", "text_hash", "w.*", "n_symbols", "word_chars", "l.*", F.monotonically_increasing_id().alias("row"))


def _above_limits(held: DataFrame, per_host: DataFrame) -> DataFrame:
    """The (host, h) of lines that stand in too many of the rows of ``held``, one for each document and line."""
    often = held.groupBy("host", "h").agg(F.count("*").alias("docs")).where(F.col("docs") > LINE_DOCS)
    return often.join(per_host, "host").where(F.col("docs") > LINE_SHARE * F.col("host_docs")).select("host", "h")


def frequent_lines(counts: DataFrame) -> DataFrame:
    """Lines above the limits, as (host, h)."""
    texts = stored(counts.select("host", "text_hash", F.array_sort(F.array_distinct("lines.h")).alias("hs"))
                   .dropDuplicates(["host", "text_hash"]), "distinct-texts")
    per_host = texts.groupBy("host").agg(F.count("*").alias("host_docs"))
    held = texts.select("host", "text_hash", F.explode("hs").alias("h"))
    suspects = stored(_above_limits(held, per_host), "suspect-lines")
    shared = held.join(suspects, ["host", "h"]).groupBy("host", "text_hash").agg(F.collect_set("h").alias("shared"))
    own = F.xxhash64(F.array_except("hs", "shared")).alias("own")
    apart = texts.join(shared, ["host", "text_hash"]).select("host", own, F.explode("shared").alias("h")).distinct()
    return _above_limits(apart, per_host)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document of (doc_id, text, source); ``source`` is its host.

    A missing text is an empty one and fails, as it has no words; a missing
    source is a host of its own. Rows that repeat an id are judged each. Returns
    per row the counts, ``base_failed``, ``removed`` (hashes of the lines to
    remove), ``left_chars`` and ``kept``.
    """
    counts = stored(text_counts(docs), "text-counts")
    often = stored(frequent_lines(counts), "frequent-lines")
    lines = counts.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    cut = lines.join(often, ["host", "h"]).groupBy("row").agg(
        F.sum("chars").alias("cut_chars"), F.collect_set("h").alias("removed"))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, x: a + x)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("total_chars") - F.coalesce("cut_chars", F.lit(0))
    return (counts.withColumn("total_chars", total).drop("lines").join(cut, "row", "left")
            .withColumn("base_failed", failed).withColumn("left_chars", left)
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_chars") >= LEFT_SHARE * F.col("total_chars")))
            .drop("row", "total_chars", "cut_chars"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without the lines that were removed; columns as given."""
    verdicts = quality_verdicts(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    verdicts = verdicts.dropDuplicates(["_id", "_host", "_hash"])
    match = (F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.coalesce("source", F.lit("")) == F.col("_host"))
             & (F.xxhash64("text") == F.col("_hash")))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_removed", F.xxhash64(_normalised(x)))), "\n")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(rest)
    cleaned = docs.join(verdicts, match).withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
