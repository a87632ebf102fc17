"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it occurs.

Tasks take documents in blocks and split them into words.  A block keeps its
documents as numbers of its own word list; the list is dealt by a hash of the word,
so that all blocks' copies of a word meet in one task, which encodes it once.  The
ids then go back to their blocks, where the documents are put together by position.
Words travel once per block, not once per occurrence, so frequent words cost no more
than others.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.llm.pretokens import WordEncoder, load_ranks, split

#: Text that one block holds, about.
BLOCK_BYTES = 8 << 20
_CHUNK = 64
_ZSTD = pa.Codec("zstd", 3)


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


class _Numbering(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """Documents as numbers of words, and the words in the order of their numbers."""

    def __init__(self) -> None:
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []
        self.size = 0
        self._numbers, self._codes, self._hash = _Numbering(), array("I"), xxhash.xxh64()

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        texts = [t or "" for t in texts]
        words, counts = split(texts)
        self._codes.extend(map(self._numbers.__getitem__, words))
        self.doc_ids += doc_ids
        self.counts += counts
        self.size += sum(map(len, texts))
        self._hash.update(repr(doc_ids).encode())
        for text in texts:
            self._hash.update(text.encode())
            self._hash.update(b"\xff")

    def parts(self, buckets: int) -> tuple[int, np.ndarray, list[list[bytes]]]:
        """The block's id, made from what it holds; its codes; its words by bucket. Codes count through the buckets in turn."""
        words = list(self._numbers)
        bucket = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % buckets
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        ends = np.searchsorted(bucket[order], np.arange(buckets), "right").tolist()
        ordered = [words[k] for k in order.tolist()]
        name = np.uint64(self._hash.intdigest()).astype(np.int64)
        return int(name), place[np.frombuffer(self._codes, np.uint32)], [ordered[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _blocks(source: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[_Block]:
    block = _Block()
    for batch in source:
        for k in range(0, batch.num_rows, _CHUNK):
            block.add(*(batch.column(c).slice(k, _CHUNK).to_pylist() for c in (0, 1)))
            if block.size >= block_bytes:
                yield block
                block = _Block()
    if block.doc_ids:
        yield block


def _planes(codes: np.ndarray) -> bytes:
    """Low bytes first, then the next, which compress far better apart."""
    return np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def encode(docs: DataFrame, ranks_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row; ``ids`` are little-endian unsigned 32-bit integers.

    Encodes as the tiktoken library does with the file's ranks and no special
    tokens.  A null or empty text has no ids.  Columns other than doc_id and text are
    ignored.  ``docs`` is read twice and should be a stored table: if it gives other
    rows the second time, the job fails.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(source, block_bytes):
            name, codes, _ = block.parts(buckets)
            yield pa.RecordBatch.from_pylist([{"block": name, "docs": block.doc_ids, "counts": block.counts, "codes": _packed(_planes(codes))}],
                                             pa.schema({"block": pa.int64(), "docs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "codes": pa.binary()}))

    def words(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(source, block_bytes):
            name, _, parts = block.parts(buckets)
            full = [k for k in range(buckets) if parts[k]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(full), pa.int64()), pa.array(full, pa.int32()), pa.array([_packed(b"\xff".join(parts[k])) for k in full], pa.binary())],
                ["block", "bucket", "words"])

    def encoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks_path, room=2_000_000)
        for batch in source:
            out = []
            for packed in batch.column("words"):
                ids = [encoder[w] for w in _unpacked(packed.as_py()).split(b"\xff")]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                out.append(_packed(np.uint32(len(ids)).tobytes() + _planes(sizes) + _planes(np.frombuffer(b"".join(ids), "<u4"))))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(out, pa.binary())], ["block", "bucket", "ids"])

    by_word = texts.mapInArrow(words, "block long, bucket int, words binary").repartition(buckets, "bucket")
    ids = by_word.mapInArrow(encoded, "block long, bucket int, ids binary")
    blocks = texts.mapInArrow(documents, "block long, docs array<long>, counts array<long>, codes binary")
    return (blocks.groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(_put_together, "doc_id long, n_tokens long, ids binary"))


def _put_together(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Documents of one block (or of repeated, equal blocks) from its words' ids."""
    if not blocks.num_rows:
        raise ValueError("words of a block without documents: the input changed between two reads")
    sizes, flat = [], []
    by_bucket = dict(zip(words["bucket"].to_pylist(), words["ids"].to_pylist(), strict=True))
    for bucket in sorted(by_bucket):
        data = _unpacked(by_bucket[bucket])
        n = 4 + 4 * int.from_bytes(data[:4], "little")
        sizes.append(_from_planes(data[4:n]))
        flat.append(_from_planes(data[n:]))
    size = np.concatenate(sizes).astype(np.int64) if sizes else np.zeros(0, np.int64)
    ids = np.concatenate(flat) if flat else np.zeros(0, "<u4")
    first = np.cumsum(size) - size
    doc_ids, n_tokens, out = [], [], []
    for row in blocks.to_pylist():
        codes = _from_planes(_unpacked(row["codes"]))
        if len(codes) and codes.max() >= len(size):
            raise ValueError("a block lacks words: the input changed between two reads")
        at = 0
        for doc_id, count in zip(row["docs"], row["counts"], strict=True):
            code = codes[at:at + count]
            at += count
            length = size[code]
            ends = np.cumsum(length)
            total = int(ends[-1]) if count else 0
            doc_ids.append(doc_id)
            n_tokens.append(total)
            out.append(ids[np.repeat(first[code] - ends + length, length) + np.arange(total)].tobytes())
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(n_tokens, pa.int64()), "ids": pa.array(out, pa.binary())})


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``ids``, joined from the table of token bytes.

    That table has as many rows as the vocabulary, so each task keeps it whole.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(ranks_path)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in source:
            texts = [b"".join(map(table.__getitem__, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(batches, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
