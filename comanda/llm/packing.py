"""Packing of tokenised documents into fixed-length training sequences.

Every partition keeps a fixed number of open windows.  A piece goes where it
leaves the least room; if it fits nowhere, the fullest window is topped up from
it and closed.  Windows still open at the end of a partition are merged in
further rounds over ever fewer partitions, so only the very last is padded.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.bpe import default_vocabulary, encoder, text_batches
from comanda.operators.session import stored

WINDOW = 1024
OPEN_WINDOWS = 16
#: Partitions whose open windows are merged by one task.
MERGE = 32
END = np.zeros(1, "<u4").tobytes()  # id 0 ends every document
_PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"
#: Pieces handed to Spark at a time; each holds its ids.
_FLUSH = 4_096


class Packer:
    """Open windows of one partition; finished pieces collect in ``done``."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.limit, self.next_id = window, open_windows, first_id
        self.gaps: list[tuple[int, int]] = []  # room and sequence id of the open windows, in order
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _put(self, gap: int, sequence: int, piece: tuple) -> None:
        key, start, total, ids = piece
        self.pieces[sequence].append((key, start, len(ids) // 4, total, sequence, self.window - gap, ids))
        gap -= len(ids) // 4
        if gap:
            insort(self.gaps, (gap, sequence))
        else:
            self.done += [(*p, False) for p in self.pieces.pop(sequence)]

    def _open(self) -> tuple[int, int]:
        self.next_id += 1
        self.pieces[self.next_id - 1] = []
        return self.window, self.next_id - 1

    def add(self, key, start: int, total: int, ids: bytes) -> None:
        """Place ids ``start`` onwards of a document of ``total`` ids."""
        placed, total_size = 0, len(ids) // 4
        while placed < total_size:
            size = total_size - placed
            best = bisect_left(self.gaps, (size, -1))
            if size >= self.window:
                gap, sequence = self._open()
            elif best < len(self.gaps):
                gap, sequence = self.gaps.pop(best)
            elif len(self.gaps) < self.limit:
                gap, sequence = self._open()
            else:
                gap, sequence = self.gaps.pop(0)
            taken = min(size, gap)
            self._put(gap, sequence, (key, start + placed, total, ids[4 * placed:4 * (placed + taken)]))
            placed += taken


def _packed(source: DataFrame, rows, key: str, window: int, open_windows: int) -> DataFrame:
    """Pack what ``rows`` reads from a partition; pieces in windows that still have room are marked ``open``."""
    kind = source.schema[key].dataType.simpleString()
    target = f"`{key}` {kind}, {_PIECE}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 33)
        schema = None

        def flush(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(found), _FLUSH):
                columns = zip(*found[at:at + _FLUSH])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names)

        names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "open"]
        for items, key_type in rows(batches):
            schema = [key_type, *[pa.int64()] * 5, pa.binary(), pa.bool_()]
            for item in items:
                packer.add(*item)
                if len(packer.done) >= _FLUSH:
                    yield from flush(packer.done)
                    packer.done = []
        yield from flush(packer.done + [(*p, True) for pieces in packer.pieces.values() for p in pieces])

    return source.mapInArrow(pack, target)


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
    window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """The training sequences, one row per piece of a document in them.

    A document is its ids followed by id 0; null and empty texts are that id
    alone.  Returns the key, ``start`` and ``length`` (its place in the
    document), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian 32-bit numbers); the pieces of a
    sequence in order of ``offset`` are its tokens.  Repeated rows and null
    keys are packed as documents of their own.
    """

    def encoded(batches):
        bpe = encoder(vocabulary)

        def typed():
            for batch in batches:
                kinds.append(batch.schema.types[0])
                yield batch

        kinds: list[pa.DataType] = []
        for rows in text_batches(typed()):
            ids, at = bpe.encode([r[1] for r in rows])
            ids = ids.astype("<u4")
            yield (
                (r[0], 0, int(b - a) + 1, ids[a:b].tobytes() + END) for r, a, b in zip(rows, at[:-1], at[1:])
            ), kinds[0]

    def leftover(batches):
        for batch in batches:
            yield zip(*[c.to_pylist() for c in batch.columns]), batch.schema.types[0]

    source = docs.select(F.col(key), F.col(text).alias("__text"))
    parts = source.rdd.getNumPartitions()
    table = stored(_packed(source, encoded, key, window, open_windows), "packed")
    done = table.where("not open")
    base = 0
    while True:
        last = parts == 1
        parts = -(-parts // MERGE)
        # Pieces arrive in the order of their windows, so that reruns agree.
        rest = (
            table.where("open").repartitionByRange(parts, "sequence_id")
            .sortWithinPartitions("sequence_id", "offset").select(key, "start", "doc_tokens", "ids")
        )
        base -= 1 << 53
        merged = _packed(rest, leftover, key, window, 1 if last else open_windows)
        table = stored(merged.withColumn("sequence_id", F.col("sequence_id") + base), "packed")
        if last:
            return done.union(table).drop("open")
        done = done.union(table.where("not open"))


def packed_corpus(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie, with a checksum of the ids of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, vocabulary or default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
