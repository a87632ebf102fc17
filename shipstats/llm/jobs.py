"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds documents.parquet, pages.parquet, labels.parquet,
embeddings.parquet and benchmark.parquet.  Vocabulary files are read from the folder that TOKENIZER_DIR
names.  Texts, ids and spans come from the operators; the jobs report digests of
them, small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipstats.llm import bpe, curves, decontamination, html_text, line_dedup, packing, quality, secrets, sharding, simhash, toxicity
from shipstats.sources.storage import stage

RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; equal texts share a shard."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, ranks_path())
    summed = stage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(summed)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    encoded = bpe.encode(_table(spark, data_dir, "documents"), ranks_path())
    decoded = bpe.decode(encoded, ranks_path())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with others, as counts and a digest."""
    kept = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word statistics, the outright checks and the rules' verdict."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    measures = stage(quality.measured(docs).drop("text"), "measures")
    rules = quality.default_rules()
    return quality.judged(measures, quality.fit(measures, rules), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    texts = html_text.main_texts(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by rule, a digest of the rules' spans, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scanned(docs, secrets.train(docs))

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined("base_spans").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a third of the ids is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), ~held_out)
    return toxicity.scored(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return curves.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that stand in benchmark items, and a digest of the items' ids."""
    found = decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
