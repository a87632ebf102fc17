"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept.  Its result is written as Parquet and read again, so a lost executor never
costs more than the stage at hand.  All stages but the last return the columns of documents;
further columns pass through whatever their names.  An empty table passes all stages.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipstats.llm import jobs, line_dedup, quality, secrets, simhash
from shipstats.sources.storage import stage


def _aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all but the ``needed`` columns in one, so that none clashes with what a stage adds."""
    return docs.select(*needed, F.struct(F.lit(1).alias("__none"), *(c for c in docs.columns if c not in needed)).alias("__others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns again, with ``n_chars`` as the length that the text has now."""
    kept = [F.col(c) if c in docs.columns and c in ("doc_id", "text") else F.col("__others").getField(c).alias(c) for c in columns]
    back = docs.select(*kept)
    return back.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else back


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject, those with null or empty texts among them."""
    rules, measures = quality.default_rules(), stage(quality.measured(_aside(docs, "doc_id", "text")), "measured-texts")
    return _restored(quality.judged(measures, quality.fit(measures, rules), rules).where("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one; null texts become empty."""
    return _restored(line_dedup.drop_shared_lines(_aside(docs, "doc_id", "text")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, all of its columns as they are."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces passwords, tokens and keys in the texts; null texts stay null."""
    return _restored(secrets.masked(_aside(docs, "doc_id", "text"), secrets.train(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over documents.parquet in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
