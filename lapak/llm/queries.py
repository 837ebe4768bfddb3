"""Each training-data operator applied to its whole table, as jobs of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm import archives, cosine, language, licenses, maxent, nearest, packing, pieces, quality, simhash, urls
from lapak.llm.common import crc_bucket, read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed_lines"), "left_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them and so measurable on the rest."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    trees = language.fit(docs.where(~held_out))
    return language.predict(docs, trees, F.col("doc_id"), held_out.alias("held_out"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives back the text."""
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), "doc_id", verify=True)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "round_trip")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that fill a line or a document, and licence passages anywhere in the documents."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.licence_notices(docs).unionByName(licenses.licence_passages(docs), allowMissingColumns=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    return archives.archive_round_trip(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Hosts and paths that are known to be bad or good.
URL_RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"),
             urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for each hundredth vector."""
    vectors = nearest.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, next to that of plain word frequencies."""
    return maxent.score_documents(read_table(spark, data_dir, "documents"), crc_bucket(F.col("doc_id"), 7) == 2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among the vectors of its label."""
    return cosine.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
