"""Language-model scores of documents from a maximum-entropy model trained on the corpus.

The next token is predicted in two steps: its class, by a softmax over features
of the tokens before it (the last word, hashed; the class two back, skipping
one; the pair of the last two classes), and the token within its class, by its
count.  Frequent words are classes of their own; rarer ones share a class by
their ending.  One outcome stands for every token that training never saw; its
weight is learned from words seen once, as each of them was new at some point.

Words reach the texts through joins, never through a vocabulary held in one
place.  Only the class weights, whose size is fixed, are sent to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.rows import ROW, with_row_id
from comanda.operators.session import stored

END = b"\n"  # closes every text; white space, so no word is equal to it
END_CLASS, UNSEEN, ONCE, TWICE, FIRST_FREQUENT = range(5)
FREQUENT, CLASSES, HASHED = 32, 64, 4096
#: Rows of the weight table: bias, last word, class two back, pair of the last two classes.
OFFSETS = np.cumsum([0, 1, HASHED, CLASSES])
WEIGHT_ROWS = int(OFFSETS[-1]) + CLASSES * CLASSES
#: Each round trains on its own part of the documents, from the weights of the round before.
ROUNDS = 3
RATE, BATCH = 0.3, 8192
#: Tokens whose features a task holds at a time; a longer text is held whole.
HELD = 200_000
SLICES, FAN_IN = 16, 32
CHUNK_BITS = 11  # rows (as a power of two) whose words are looked up together
TOKEN = np.dtype([("word", "<u2"), ("is", "u1"), ("learn", "u1")])


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _chunk_words(docs: DataFrame) -> DataFrame:
    """``chunk``, ``word`` and ``n`` (its count in training texts) for the distinct words of each chunk."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chunk, seen = ["chunk", "word", "n"], None, Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([chunk] * len(seen), pa.int64()), pa.array(seen.keys(), pa.binary()),
                pa.array(seen.values(), pa.int64()),
            ], names)

        for batch in batches:
            for row, held_out, text in zip(*[c.to_pylist() for c in batch.columns]):
                if row >> CHUNK_BITS != chunk:
                    if seen:
                        yield flush()
                    chunk, seen = row >> CHUNK_BITS, Counter()
                if held_out:
                    for word in set(tokens(text)):
                        seen[word] += 0
                else:
                    seen.update(tokens(text))
        if seen:
            yield flush()

    return docs.select(ROW, "held_out", "text").mapInArrow(count, "chunk long, word binary, n long")


def _word_class(count: Column) -> Column:
    """Class of a word of the given training count; a null ``rank`` means not among the frequent."""
    ending = F.pmod(F.xxhash64(F.expr("right(cast(word as string), 2)")), F.lit(CLASSES - FIRST_FREQUENT - FREQUENT))
    return (
        F.when(F.col("word") == F.lit(END), END_CLASS)
        .when(count <= 0, UNSEEN).when(count == 1, ONCE).when(count == 2, TWICE)
        .when(F.col("rank").isNotNull(), F.col("rank") + FIRST_FREQUENT)
        .otherwise(ending + FIRST_FREQUENT + FREQUENT).cast("int")
    )


def _vocabulary(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Per chunk and word its count, classes and log10 share of its class; all training tokens; distinct ones."""
    by_word = Window.partitionBy("word")
    words = stored(
        _chunk_words(docs).select(
            "chunk", "word", F.sum("n").over(by_word).alias("c"),
            (F.row_number().over(by_word.orderBy("chunk")) == 1).alias("first"),
        ),
        "words",
    )
    distinct = words.where("first and c > 0")
    total, kinds = distinct.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    # A fixed, small number of words and of classes: safe to collect and to broadcast.
    top = distinct.where((F.col("c") > 2) & (F.col("word") != F.lit(END))).orderBy(F.desc("c"), "word").limit(FREQUENT)
    ranks = docs.sparkSession.createDataFrame(
        [(bytes(r["word"]), i) for i, r in enumerate(top.collect())], "word binary, rank int"
    )
    words = words.join(F.broadcast(ranks), "word", "left").select(
        "chunk", "word", "c", "first", _word_class(F.col("c")).alias("is"), _word_class(F.col("c") - 1).alias("learn")
    )
    sums = words.where("first and c > 0").groupBy("is").agg(F.sum("c").alias("of"))
    share = F.when(F.col("is") == UNSEEN, 0.0).otherwise(F.log10(F.col("c") / F.col("of")))
    return words.join(F.broadcast(sums), "is", "left").select("chunk", "word", "c", "is", "learn", share.alias("share")), total, kinds


def _encode(docs: DataFrame, words: DataFrame, total: int, kinds: int) -> DataFrame:
    """Per row its token counts, base score, log10 share within classes, and its tokens as numbers."""

    def encode(texts: pa.Table, known: pa.Table) -> pa.Table:
        index = {w: i for i, w in enumerate(known.column("word").to_pylist())}
        count, kind, learn, share = (known.column(c).to_numpy() for c in ("c", "is", "learn", "share"))
        base = np.log10((count + 1) / (total + kinds + 1))
        table = np.zeros(len(index), TOKEN)
        table["word"] = [crc32(w) % HASHED for w in index]
        table["is"], table["learn"] = kind, learn
        found = {"n_tokens": [], "n_known": [], "base_score": [], "inner": [], "tokens": []}
        for text in texts.column("text"):
            at = np.array(list(map(index.__getitem__, tokens(text.as_py()))))
            found["n_tokens"].append(len(at))
            found["n_known"].append(int((count[at] > 0).sum()))
            found["base_score"].append(float(base[at].sum()))
            found["inner"].append(float(share[at].sum()))
            found["tokens"].append(table[at].tobytes())
        kept = {c: texts.column(c) for c in (ROW, "held_out")}
        return pa.table(kept | found)

    chunk = F.shiftright(ROW, CHUNK_BITS).alias("chunk")
    texts = docs.select(chunk, ROW, "held_out", "text").groupBy("chunk")
    return texts.cogroup(words.groupBy("chunk")).applyInArrow(
        encode, f"{ROW} long, held_out boolean, n_tokens long, n_known long, base_score double, inner double, tokens binary"
    )


def _features(of: np.ndarray, starts: np.ndarray, classes: str) -> list[np.ndarray]:
    """Weight rows active at every token besides the bias; ``starts`` are the first tokens of texts."""
    word, kind = of["word"].astype(np.int64), of[classes].astype(np.int64)
    last, one_back, two_back = np.roll(word, 1), np.roll(kind, 1), np.roll(kind, 2)
    # What stands before a text is its neighbour's end, the same for every text.
    last[starts], one_back[starts], two_back[starts] = crc32(END) % HASHED, END_CLASS, END_CLASS
    second = starts[starts + 1 < len(of)] + 1
    two_back[second] = END_CLASS
    return [OFFSETS[1] + last, OFFSETS[2] + two_back, OFFSETS[3] + CLASSES * two_back + one_back]


def _logits(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Class scores less the greatest one; row 0 of the weights, the bias, is always active."""
    logits = weights[rows[0]]
    for active in rows[1:]:
        logits += weights[active]
    logits += weights[0]
    logits -= logits.max(axis=1, keepdims=True)
    return logits


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of about ``HELD`` tokens at a time: their tokens in a row, and where each text begins."""
    raw, held = [], 0
    for text in batch.column("tokens"):
        raw.append(text.as_py())
        held += len(raw[-1]) // TOKEN.itemsize
        if held >= HELD:
            yield _joined(raw)
            raw, held = [], 0
    if raw:
        yield _joined(raw)


def _joined(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in raw], np.int64) // TOKEN.itemsize
    return np.frombuffer(b"".join(raw), TOKEN), np.cumsum(sizes) - sizes


def _learn(weights: np.ndarray, squares: np.ndarray, rows: list[np.ndarray], target: np.ndarray) -> None:
    """One gradient step on a batch, each weight with a rate of its own."""
    error = np.exp(_logits(weights, rows))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(target)), target] -= 1
    bias = error.sum(axis=0)
    squares[0] += bias**2
    weights[0] -= RATE * bias / np.sqrt(squares[0] + 1)
    for active in rows:
        order = np.argsort(active, kind="stable")
        first = np.flatnonzero(np.diff(active[order], prepend=-1))
        touched, gradient = active[order][first], np.add.reduceat(error[order], first, axis=0)
        squares[touched] += gradient**2
        weights[touched] -= RATE * gradient / np.sqrt(squares[touched] + 1)


def _train(encoded: DataFrame) -> np.ndarray:
    """Class weights after all rounds: tasks learn from their documents, and their weights are averaged."""
    spark = encoded.sparkSession
    weights = np.zeros((WEIGHT_ROWS, CLASSES), np.float32)
    layout = "task int, slice int, n double, weights binary"

    for part in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, squares, n = start.value.copy(), np.zeros((WEIGHT_ROWS, CLASSES), np.float32), 0
            for batch in batches:
                for of, starts in _texts(batch):
                    # Contexts hold unseen words too, as those of other texts will.
                    rows = _features(of, starts, "learn")
                    for at in range(0, len(of), BATCH):
                        _learn(own, squares, [r[at:at + BATCH] for r in rows], of["learn"][at:at + BATCH])
                    n += len(of)
            if n:
                task = TaskContext.get().partitionId()
                slices = [s.tobytes() for s in np.array_split(own * n, SLICES)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([task] * SLICES, pa.int32()), pa.array(range(SLICES), pa.int32()),
                    pa.array([float(n)] * SLICES), pa.array(slices, pa.binary()),
                ], ["task", "slice", "n", "weights"])

        def add(found: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(w, np.float32).astype(np.float64) for w in found.column("weights").to_pylist())
            return pa.table({
                "task": pa.array([found.column("task")[0].as_py() // FAN_IN], pa.int32()),
                "slice": found.column("slice")[:1], "n": [sum(found.column("n").to_pylist())],
                "weights": [total.astype(np.float32).tobytes()],
            })

        mine = encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64(ROW), F.lit(ROUNDS)) == part)).select("tokens")
        tasks = mine.rdd.getNumPartitions()
        sums = mine.mapInArrow(learn, layout)
        while True:
            # A group never holds more than FAN_IN parts, however many tasks there are.
            sums = sums.groupBy("slice", F.floor(F.col("task") / FAN_IN)).applyInArrow(add, layout)
            tasks = -(-tasks // FAN_IN)
            if tasks <= 1:
                break
        slices = sorted(sums.collect(), key=lambda r: r["slice"])
        if slices:
            flat = np.concatenate([np.frombuffer(r["weights"], np.float32) / r["n"] for r in slices])
            weights = flat.astype(np.float32).reshape(WEIGHT_ROWS, CLASSES)
    return weights


def score_texts(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Scores of every row under a model learned from the rows that ``held_out`` leaves.

    Returns ``__row``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    counts plus one) and ``score`` (the model's log10 probability).  Null texts
    count as empty ones, which consist of their end; a null condition means
    training.  ``docs`` must be a table scan.
    """
    rows = with_row_id(docs.select(F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text")))
    words, total, kinds = _vocabulary(rows)
    encoded = stored(_encode(rows, words, total, kinds), "tokens")
    weights = docs.sparkSession.sparkContext.broadcast(_train(encoded))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outer = []
            for of, starts in _texts(batch):
                rows, found = _features(of, starts, "is"), np.empty(len(of))
                for at in range(0, len(of), BATCH):
                    part = of["is"][at:at + BATCH]
                    logits = _logits(weights.value, [r[at:at + BATCH] for r in rows])
                    chosen = logits[np.arange(len(part)), part]
                    found[at:at + BATCH] = chosen - np.log(np.exp(logits).sum(axis=1))
                outer.append(np.add.reduceat(found, starts) / np.log(10))
            if outer:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(outer))], [ROW, "outer"])

    outer = encoded.select(ROW, "tokens").mapInArrow(score, f"{ROW} long, outer double")
    return encoded.drop("tokens").join(outer, ROW).select(
        ROW, "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", (F.col("inner") + F.col("outer")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    ids = with_row_id(docs.select("doc_id"))
    return ids.join(score_texts(docs, held_out), ROW).drop(ROW)
