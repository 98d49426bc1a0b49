"""Near-duplicate detection with 64-bit fingerprints and Golay-code keys.

The binary Golay code splits all 23-bit words into balls of radius three around
its 4,096 codewords.  A fingerprint is cut into three segments.  If two
fingerprints differ in at most two bits, one segment agrees (three segments,
two errors), and the next one differs in at most two bits, so that both reach a
common codeword with one bit changed.  The agreeing segment and that codeword
form a key; every fingerprint has five keys a segment on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.components import connected_components
from comanda.llm.rows import ROW, with_row_id
from comanda.operators.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Position and width of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys shared by more fingerprints than this are searched through one-bit neighbours instead.
CROWDED = 64
_GENERATOR = 0b101011100011  # generator polynomial of the binary Golay code


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``words`` words; a shorter text is one run, an empty one has none."""
    # Splitting bytes cuts at the six ASCII white-space characters only, and lowers A-Z only.
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    ends = (ends[min(words, len(tokens)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingle hashes."""
    hashes = shingle_hashes(text or "", words)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``__row`` and ``fp`` (the fingerprint as a signed long) of every row; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [ROW, "fp"])

    return docs.select(ROW, text).mapInArrow(compute, f"{ROW} long, fp long")


@lru_cache(1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every word's upper 12 bits, and the error pattern that belongs to a remainder."""
    upper = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper = np.where(upper >> bit & 1, upper ^ (_GENERATOR << (bit - 11)), upper)
    flips = np.array([0, *(1 << i for i in range(23))])
    errors = (flips[:, None, None] ^ flips[:, None] ^ flips).ravel()
    pattern = np.zeros(1 << 11, np.int64)
    pattern[upper[errors >> 11] ^ errors & 2047] = errors
    return upper, pattern


def golay_keys(words: np.ndarray) -> np.ndarray:
    """The codewords nearest to each 23-bit word and to its one-bit neighbours; repeats are -1.

    Two words at most two bits apart always share one.  A codeword is given by
    its upper twelve bits, which determine it.
    """
    remainder, pattern = _golay_tables()
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(23))])
    near = np.sort((near ^ pattern[remainder[near >> 11] ^ near & 2047]) >> 11, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return near


def search_keys(prints: DataFrame) -> DataFrame:
    """``fp`` and ``key`` for every key of every fingerprint."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            parts = [(fp >> np.uint64(at)) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
            for i, part in enumerate(parts):
                codes = golay_keys(parts[(i + 1) % len(parts)].astype(np.int64))
                row, col = np.nonzero(codes >= 0)
                key = (part[row].astype(np.int64) << 14) | (codes[row, col] << 2) | i
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fp.view(np.int64)[row]), pa.array(key)], ["fp", "key"]
                )

    return prints.mapInArrow(expand, "fp long, key long")


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Links among fingerprints at most two bits apart, through the words one bit from both.

    Every fingerprint points to itself and its 64 neighbours; all that meet at
    a word are within two bits of each other and are linked to the smallest.
    The work grows with the number of fingerprints, not with their pairs.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    met = prints.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    least = met.groupBy("at").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return met.join(least, "at").where("fp != low").select(F.col("fp").alias("a"), F.col("low").alias("b"))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``max_distance`` bits apart."""
    if max_distance != MAX_DISTANCE:
        raise ValueError("three segments find fingerprints at most two bits apart")
    keys = stored(search_keys(prints), "golay-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, "key"), "shared-keys")
    calm = shared.where(F.col("n") <= CROWDED)
    pairs = (
        calm.select("key", F.col("fp").alias("a")).join(calm.select("key", F.col("fp").alias("b")), "key")
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    crowded = shared.where(F.col("n") > CROWDED).select("fp").distinct()
    return pairs.union(_neighbour_links(crowded)).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``__row``, key, ``fp`` and ``component_id`` (the smallest key of the group) of every row.

    Rows whose fingerprints are linked at two bits or fewer, directly or
    through others, form a group; rows without a word have fingerprint zero and
    are linked like any other.  A null key is never a group's smallest unless
    all its keys are null.  ``docs`` must be a table scan.
    """
    rows = with_row_id(docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")))
    rows = stored(rows.select(ROW, "__key").join(fingerprints(rows, "__text", words), ROW), "fingerprints")
    groups = connected_components(near_links(rows.select("fp").distinct()))
    # Copies share a fingerprint and are combined before anything is joined to them.
    prints = rows.groupBy("fp").agg(F.min("__key").alias("first")).join(
        groups.withColumnRenamed("node", "fp"), "fp", "left"
    ).withColumn("component", F.coalesce("component", "fp"))
    first = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = prints.join(first, "component").select("fp", "component_id", "component")
    return rows.join(labels, "fp").select(ROW, F.col("__key").alias(key), "fp", "component", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with the smallest key of each near-duplicate group (of repeated rows, the first)."""
    groups = near_duplicates(docs, key, text)
    rank = F.struct(F.col(key).isNull(), F.col(key), ROW)
    kept = groups.groupBy("component").agg(F.min(rank)[ROW].alias(ROW)).select(ROW)
    return with_row_id(docs).join(kept, ROW, "left_semi").drop(ROW)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
