"""Removal of byte strings that occur earlier in the corpus, by suffix sorting.

Sorting the suffixes of a whole corpus would move it many times over.  Two equal
strings of ``LENGTH`` bytes contain the same lowest-hashed gram at the same
place, so it is enough to bring together the surroundings of grams that occur
more than once.  Their suffixes are sorted in two stages: those smaller than
their successor directly, all others by one scan over the buckets of first
bytes.  Neighbours with a common prefix of ``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.rows import ROW, with_row_id
from comanda.operators.session import stored

LENGTH, GRAM = 100, 32
#: Longest part of a text handled at a time, and bytes of short texts handled together.
#: Both fit into the 24 bits of a sort key that hold a position.
PIECE, JOINED = 1 << 22, 1 << 18
#: Grams with more occurrences than this are compared string by string across all tasks.
CROWDED = 20_000
_MIX = 0x9E3779B97F4A7C15


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, first byte highest; zeros follow the text."""
    found = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        found = (found[:-step] << np.uint64(8 * step)) | found[step:]
    return found[: len(text)]


def anchors(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams that stand for the strings of joined texts: their hash, and first and number of strings each stands for."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, factor = text.astype(np.uint64) + np.uint64(1), _MIX
    for step in (1, 2, 4, 8, 16):  # doubles the gram up to GRAM bytes
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
        factor = factor * factor % (1 << 64)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(_MIX)
    # The leftmost of the lowest grams: the position breaks ties.
    low = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - GRAM + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    low = np.minimum(low[: len(low) - rest], low[rest:])
    # Strings that run into the next text are none.
    left = np.repeat(np.cumsum(sizes), sizes)[: len(low)] - np.arange(len(low))
    inside = np.flatnonzero(left >= LENGTH)
    chosen = (low[inside] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return grams[chosen[first]].view(np.int64), inside[first], np.diff(first, append=len(chosen))


def _pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in pieces that together hold each of its strings once."""
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, max(1, len(whole) - LENGTH + 1), PIECE):
        yield at, whole[at: at + PIECE + LENGTH - 1]


def _directly_sorted(at: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Suffixes ``at`` by their first LENGTH bytes or more; only ties are compared further."""
    group, depth, tied = np.zeros(len(at), np.int64), 0, np.arange(len(at))
    while len(tied) and depth < LENGTH:
        behind = at[tied] + depth
        value = np.where(behind < len(words), words[np.minimum(behind, len(words) - 1)], np.uint64(0))
        order = np.lexsort((value, group[tied]))
        at[tied], value, old = at[tied][order], value[order], group[tied][order]
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (old[1:] != old[:-1])])
        first = np.flatnonzero(new)
        group[tied] = tied[first][np.cumsum(new) - 1]
        tied = tied[np.repeat(np.diff(first, append=len(tied)) > 1, np.diff(first, append=len(tied)))]
        depth += 8
    return at


def suffix_array(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first LENGTH bytes or more."""
    size = len(text)
    # A suffix compares with its successor as the first two different bytes do.
    differs = np.append(text[:-1] != text[1:], True)
    change = np.minimum.accumulate(np.where(differs, np.arange(size), size)[::-1])[::-1]
    smaller = np.where(change == size - 1, True, text[change] < text[np.minimum(change + 1, size - 1)])
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    direct = _directly_sorted(np.flatnonzero(smaller), words)
    sizes = np.bincount(text[direct], minlength=256)
    order, bounds = np.empty(size, np.int64), np.cumsum(sizes)
    for byte in np.flatnonzero(sizes):
        order[ends[byte] - sizes[byte]: ends[byte]] = direct[bounds[byte] - sizes[byte]: bounds[byte]]

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        byte = text[before]
        before = before[np.argsort(byte, kind="stable")]
        for b, n in zip(*np.unique(byte, return_counts=True)):
            order[heads[b]: heads[b] + n], before = before[:n], before[n:]
            heads[b] += n

    for byte in np.flatnonzero(counts):
        seen = ends[byte] - counts[byte]
        while seen < heads[byte]:  # runs of one byte add to their own bucket
            seen, last = heads[byte], seen
            induce(order[last:seen])
        induce(order[ends[byte] - sizes[byte]: ends[byte]])
    return order


def repeated_strings(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of positions in joined contexts whose LENGTH bytes also begin earlier."""
    valid = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) >= LENGTH
    words = _words(text)
    order = suffix_array(text, words)
    order = order[valid[order]]
    same = np.arange(1, len(order))
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same = same[words[order[same] + depth] == words[order[same - 1] + depth]]
    new = np.ones(len(order), bool)
    new[same] = False
    repeated = np.zeros(len(text) + 2, np.int8)
    repeated[order + 1] = 1
    repeated[np.minimum.reduceat(order, np.flatnonzero(new)) + 1] = 0
    # No string begins at the end of a context, so runs do not cross contexts.
    change = np.diff(repeated)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _anchor_table(docs: DataFrame) -> DataFrame:
    """``gram``, ``__row`` and ``run``: first string (upper bits) and number of strings (low 8 bits)."""

    def find(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        rows, at, pieces = zip(*held)
        sizes = np.array([len(p) for p in pieces])
        gram, first, count = anchors(np.concatenate(pieces), sizes)
        ends = np.cumsum(sizes)
        of = np.searchsorted(ends, first, side="right")
        first += (np.array(at) - ends + sizes)[of]
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(np.array(rows)[of]), pa.array(first << 8 | count)], ["gram", ROW, "run"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for at, piece in _pieces(text.as_py()):
                    held.append((row, at, piece))
                    size += len(piece)
                    if size > JOINED:
                        yield find(held)
                        held, size = [], 0
        if held:
            yield find(held)

    return docs.select(ROW, "text").mapInArrow(gathered, f"gram long, {ROW} long, run long")


_CONTEXT = f"gram long, n long, key long, {ROW} long, at long, context binary"


def _contexts(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The bytes that the strings of each shared gram cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                key, row, text, runs = part.columns
                of = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy())
                gram, n, run = (runs.flatten().field(c) for c in ("gram", "n", "run"))
                at, count = run.to_numpy() >> 8, run.to_numpy() & 255
                texts, ends = text.to_pylist(), at + count + LENGTH - 1
                context = [texts[i][a:b] for i, a, b in zip(of.tolist(), at.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [gram, n, key.take(pa.array(of)), row.take(pa.array(of)), pa.array(at), pa.array(context, pa.binary())],
                    ["gram", "n", "key", ROW, "at", "context"],
                )

    runs = shared.groupBy(ROW).agg(F.collect_list(F.struct("gram", "n", "run")).alias("runs"))
    return docs.join(runs, ROW).select("key", ROW, "text", "runs").mapInArrow(cut, _CONTEXT)


def _sorted_repeats(contexts: DataFrame) -> DataFrame:
    """Spans of repeated string starts among contexts of the same gram."""

    def repeats(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        gram, row, at, context = (c.combine_chunks() for c in pa.Table.from_batches(held).columns)
        gram, row, at, size = (c.to_numpy() for c in (gram, row, at, pc.binary_length(context)))
        # Of equal contexts only the first can hold a first occurrence, and
        # strings of different grams differ: both need no sorting.
        name = context.dictionary_encode().indices.to_numpy()
        new = np.diff(np.maximum.accumulate(name), prepend=-1) > 0
        first, last = at[~new], (at + size)[~new] - LENGTH
        different = np.flatnonzero(new)
        begin = np.flatnonzero(np.append(True, np.diff(gram[different]) != 0))
        of_gram = np.diff(begin, append=len(different))
        different = different[np.repeat(of_gram > 1, of_gram)]
        rows = row[~new]
        if len(different):
            text = np.frombuffer(b"".join(context.take(pa.array(different)).to_pylist()), np.uint8)
            a, b = repeated_strings(text, size[different])
            ends = np.cumsum(size[different])
            of = np.searchsorted(ends, a, side="right")
            shift = (at[different] - ends + size[different])[of]
            rows = np.append(rows, row[different][of])
            first, last = np.append(first, a + shift), np.append(last, b + shift)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(first), pa.array(last)], [ROW, "first", "last"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            change = np.flatnonzero(np.diff(batch.column(0).to_numpy()))
            if len(change):  # all grams but the last are complete
                yield repeats([*held, batch.slice(0, change[-1] + 1)])
                held, batch = [], batch.slice(change[-1] + 1)
            if batch.num_rows:
                held.append(batch)
        if held:
            yield repeats(held)

    grouped = contexts.repartition("gram").sortWithinPartitions("gram", "key", ROW, "at")
    return grouped.select("gram", ROW, "at", "context").mapInArrow(search, f"{ROW} long, first long, last long")


def _counted_repeats(contexts: DataFrame) -> DataFrame:
    """The same for grams with very many occurrences: equal strings are grouped by a 128-bit digest."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("digest", pa.binary()), ("key", pa.int64()), (ROW, pa.int64()), ("at", pa.int64())])
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = zip(*[c.to_pylist() for c in batch.slice(part, 1000).columns])
                yield _table([
                    (xxhash.xxh3_128_digest(context[i: i + LENGTH]), key, row, at + i)
                    for key, row, at, context in rows for i in range(len(context) - LENGTH + 1)
                ], schema)

    # Of equal contexts only the first can hold a first occurrence: the others are repeated whole.
    place = F.struct("key", ROW, "at")
    different = contexts.groupBy("context").agg(F.min(place).alias("earliest"))
    copies = contexts.join(different, "context").where(place != F.col("earliest")).select(
        ROW, F.col("at").alias("first"), (F.col("at") + F.octet_length("context") - LENGTH).alias("last")
    )
    found = different.select("earliest.*", "context").mapInArrow(strings, f"digest binary, key long, {ROW} long, at long")
    first = found.groupBy("digest").agg(F.min(place).alias("earliest"))
    return copies.union(found.join(first, "digest").where(place != F.col("earliest")).select(
        ROW, F.col("at").alias("first"), F.col("at").alias("last")
    ))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's text without the bytes covered by a LENGTH-byte string that starts earlier.

    Earlier means a smaller integer key (null last; then the order of rows), or
    an earlier place in the same text.  Strings are judged on the input, and
    overlapping ones count.  Returns ``__row``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes, joined).
    Null texts count as empty.  ``docs`` must be a table scan.
    """
    rows = with_row_id(docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("key"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    ))
    found = _anchor_table(rows)
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    contexts = stored(_contexts(rows, found.join(often, "gram")), "contexts")
    spans = _sorted_repeats(contexts.where(F.col("n") <= CROWDED)).union(
        _counted_repeats(contexts.where(F.col("n") > CROWDED))
    )
    spans = stored(spans.groupBy(ROW).agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (ROW, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept", pa.binary()),
        ])
        for batch in batches:
            found = []
            for row, whole, removed in zip(*[c.to_pylist() for c in batch.columns]):
                kept, end, count = [], 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in removed or []):
                    if first > end or not count:
                        kept.append(whole[end:first])
                        count += 1
                    end = max(end, last + LENGTH)
                left = b"".join([*kept, whole[end:]])
                found.append((row, len(whole), len(whole) - len(left), count, left))
            yield _table(found, schema)

    return rows.join(spans, ROW, "left").select(ROW, "text", "spans").mapInArrow(
        remove, f"{ROW} long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return with_row_id(docs.select("doc_id")).join(left, ROW).drop(ROW)
