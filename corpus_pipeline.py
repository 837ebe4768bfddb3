"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists (name, function) pairs. A function takes the session, the
documents that the stage before it kept, and the data folder. ``run`` writes
every stage's result to the shared checkpoint folder and hands the written table
to the next stage, so that a failed job loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm import language, packing, quality, simhash
from lapak.llm.common import read_table, stored

#: Documents whose language is less certain than this are left out.
LEAST_SCORE = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cut lines that a host repeats from the others."""
    return quality.keep_good_documents(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no recognisable language; fill in missing language labels."""
    judged = language.predict(docs, language.fit(docs), F.struct("*").alias("doc"))
    good = judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return good.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep the document with the smallest id."""
    return simhash.keep_first_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
