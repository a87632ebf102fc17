"""Packing documents into training sequences: best-fit decreasing over remaining capacities.

Documents are tokenized and only those longer than a sequence are cut.  Pieces are
then dealt at random into groups of bounded size, each packed by one task: longest
piece first, each into the open sequence that it fills best.  A segment tree over
the remaining capacities finds that sequence in logarithmic time.  A group leaves
at most its last few sequences unfilled, which is nothing against its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipstats.llm.pretokens import split, word_encoder

CAPACITY = 2048
END_ID = 0
#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000
#: Texts split into words at a time.
_CHUNK = 64


def encode_texts(texts: list[str | None], ranks_path: str) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    encoder = word_encoder(ranks_path)
    for k in range(0, len(texts), _CHUNK):
        words, counts = split([t or "" for t in texts[k:k + _CHUNK]])
        ids, at = [encoder[w] for w in words], 0
        for n in counts:
            yield b"".join(ids[at:at + n])
            at += n


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenized documents in pieces of at most ``capacity``: (doc_id, piece, start, length, ids).

    Every document's ids end with ``end_id``; a null or empty text is that id alone.
    Longer documents are cut so that all pieces but the first are full.  ``ids``
    holds little-endian unsigned 32-bit integers; ``start`` counts the document's ids before the piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1).to_pylist(), ranks_path), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree that knows where there are any."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._some = bytearray(2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        node = self._leaves + room
        while node and not self._some[node]:
            self._some[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (sequence, room) with the least room of at least ``length``."""
        some, node = self._some, self._leaves + length
        if not some[node]:
            while node > 1 and (node & 1 or not some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if some[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            some[node] = 0
            while node > 1 and not some[node ^ 1]:
                node >>= 1
                some[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence (from 0) and offset there."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins, opened = OpenSequences(capacity), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = bins.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence, room = found
        sequences[k], offsets[k] = sequence, capacity - room
        if room > length:
            bins.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps from 0.

    Needs doc_id, piece and length (1 to ``capacity``); other columns pass through,
    but earlier ones named sequence_id or offset are replaced.  The input is read
    twice, so it should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = pieces.count() // group_pieces + 1
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(table["length"].to_numpy(), capacity)
        table = table.drop_columns(["__group"])
        return (table.append_column("sequence_id", pa.array(sequences + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
    return dealt.groupBy("__group").applyInArrow(packed, schema)
