"""Lines that many documents share: dropped everywhere but in one document.

Lines are known by a 64-bit hash and a 32-bit fingerprint.  Those found in enough
documents are dealt into shards; each shard keeps a minimal perfect hash of its
lines with arrays of fingerprints, document counts and the document that keeps the
line.  The hashes of all lines are sent to their shard and probe the arrays there,
so lines are never joined with lines.  A line that a large share of the documents
holds is spread over several copies of its shard.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.llm import perfect_hash
from shipstats.sources.storage import stage

MIN_CHARS = 20
MIN_DOCS = 3
#: Lines in one shard's arrays, and probing lines in one task's group, on average.
SHARD_LINES = 200_000
PROBE_ROWS = 100_000

_LINES = "doc_id long, row long, line int, hash long, print int"


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()


def _code_points(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "replace"))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count; ``row`` tells rows apart that share a doc_id."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, rows, numbers, keys = [], [], [], []
            for doc_id, row, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                for number, line in enumerate((text or "").encode().split(b"\n")):
                    if len(line) >= min_chars and _code_points(key := line_key(line)) >= min_chars:
                        ids.append(doc_id)
                        rows.append(row)
                        numbers.append(number)
                        keys.append(key)
            hashes = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys)).view(np.int64)
            prints = np.fromiter((xxhash.xxh32_intdigest(k) for k in keys), np.uint32, len(keys)).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(numbers, pa.int32()), pa.array(hashes),
                 pa.array(prints)], ["doc_id", "row", "line", "hash", "print"])

    return docs.select("doc_id", "row", "text").mapInArrow(batches, _LINES)


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    """The arrays of one shard, pickled into one value."""
    hashes = lines["hash"].to_numpy().view(np.uint64)
    # lines with the same 64-bit hash but other fingerprints: the arrays hold one, the rest are kept aside in full
    _, first = np.unique(hashes, return_index=True)
    levels = perfect_hash.build(hashes[first])
    place = perfect_hash.lookup(levels, hashes[first])
    arrays = []
    for name in ("print", "docs", "keeper"):
        values = lines[name].to_numpy()
        array = np.empty(len(first), values.dtype)
        array[place] = values[first]
        arrays.append(array)
    others = np.setdiff1d(np.arange(len(hashes)), first)
    aside = {(int(hashes[k]), int(lines["print"][int(k)].as_py())): int(lines["keeper"][int(k)].as_py()) for k in others}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "arrays": [pickle.dumps((levels, arrays, aside))]})


def _probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
    """The lines of one group that their shard's arrays tell to drop."""
    if not len(lines) or not len(shard):
        return lines.slice(0, 0).select(["doc_id", "row", "line"])
    levels, (prints, _, keepers), aside = pickle.loads(shard["arrays"][0].as_py())
    hashes = lines["hash"].to_numpy().view(np.uint64)
    seen = lines["print"].to_numpy()
    ids = lines["doc_id"].to_pandas(integer_object_nulls=True).to_numpy()
    place = perfect_hash.lookup(levels, hashes)
    known = (place >= 0) & (prints[place] == seen)
    drop = known & (ids != keepers[place])
    if aside:
        for k in np.flatnonzero(~known):
            keeper = aside.get((int(hashes[k]), int(seen[k])))
            drop[k] = keeper is not None and keeper != ids[k]
    return lines.select(["doc_id", "row", "line"]).filter(pa.array(drop))


def shared_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(hash, print, docs, keeper) of the lines found in at least ``min_docs`` documents; the largest doc_id keeps the line."""
    return (lines.groupBy("hash", "print").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("docs") >= min_docs))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased.  One of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the largest doc_id that holds it (every
    time it occurs there).  Rows that share a doc_id count as one document.  A null
    or empty text is one empty line.  Columns other than text pass through; a
    null doc_id counts as no document and keeps no shared line.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    lines = stage(_hashed_lines(keyed.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("__row").alias("row"), "text"),
                                min_chars), "lines")
    shared = stage(shared_lines(lines, min_docs), "shared-lines")
    shards = shared.count() // SHARD_LINES + 1
    copies = lines.count() // (PROBE_ROWS * shards) + 1

    def shard(hashed: DataFrame) -> DataFrame:
        return hashed.withColumn("shard", F.pmod(F.shiftright("hash", 8), F.lit(shards)).cast("int"))

    arrays = shard(shared).groupBy("shard").applyInArrow(_build_shard, "shard int, arrays binary")
    arrays = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    probes = shard(lines).withColumn("copy", F.pmod(F.xxhash64("doc_id", "row"), F.lit(copies)).cast("int"))
    dropped = stage(
        probes.groupBy("shard", "copy").cogroup(arrays.groupBy("shard", "copy"))
        .applyInArrow(_probe_shard, "doc_id long, row long, line int")
        .groupBy("doc_id", "row").agg(F.collect_set("line").alias("__dropped")), "dropped-lines")
    marks = dropped.select(F.col("doc_id").alias("__id"), F.col("row").alias("__mark"), "__dropped")
    joined = keyed.join(marks, (F.col("__row") == F.col("__mark")) & F.col("doc_id").cast("long").eqNullSafe(F.col("__id")), "left")
    return _without_lines(joined.drop("__row", "__id", "__mark"))


def _without_lines(marked: DataFrame) -> DataFrame:
    columns = [c for c in marked.columns if c not in ("text", "__dropped", "n_lines", "n_dropped")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("__dropped").to_pylist(), strict=True):
                text = text or ""
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(len(dropped or ()))
                if dropped:
                    gone = set(dropped)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], [*columns, "text", "n_lines", "n_dropped"])

    schema = T.StructType([marked.schema[c] for c in columns] + [
        T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return marked.mapInArrow(batches, schema)
