"""Toxic passages: runs of words that are together far likelier in toxic texts.

Every word has log-odds of being toxic, learned from labelled texts.  Dirichlet
priors make up for thin evidence: a word's share of toxic texts is drawn
towards that of its first six letters, theirs towards the first five, and so on
down to the share of all texts, so an inflected form never seen before inherits
the odds of its stem.  Counts are kept in a fixed number of hashed buckets, so
the model has one size whatever the corpus.

A text is scanned once for all its maximal scoring runs of words.  How high such
a run scores in harmless text by chance follows an extreme-value distribution
fitted on labelled texts; the surprise of all runs beyond chance adds up to the
evidence on a text, which a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from comanda.operators.session import stored

#: Letters of any alphabet; everything else in ASCII separates words.
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BUCKETS = 1 << 20
#: Leading letters whose odds a word falls back on.
STEMS = (3, 4, 5, 6)
#: Texts' worth of belief in the shorter stem's odds.
PRIOR_TEXTS = 5.0
#: What each word costs a passage; without it passages would run on through neutral words.
WORD_COST = 1.0
#: The model learns from about this many labelled texts at most.
MAX_LABELLED = 100_000
#: Evidence beyond this, in natural logs, makes no text any more toxic.
MOST_EVIDENCE = 20.0
#: Word scores remembered by a task before it starts afresh.
REMEMBERED = 500_000

PASSAGE = ArrayType(StructType().add("start", "integer").add("end", "integer").add("score", "double"))


@dataclass(frozen=True)
class Detector:
    """Counts of toxic and harmless texts per bucket, and how to read a passage's score."""

    toxic: np.ndarray
    harmless: np.ndarray
    base: float
    decay: float = 1.0
    log_rate: float = 0.0
    intercept: float = -4.0
    slope: float = 1.0


def _buckets(word: str) -> list[int]:
    """Buckets of the word's stems, shortest first, then of the word itself."""
    stems = [zlib.crc32(f"{word[:n]}*".encode()) % BUCKETS for n in STEMS if len(word) >= n]
    return [*stems, zlib.crc32(word.encode()) % BUCKETS]


class _WordScores(dict):
    """Score of each word as written, worked out when it is first met."""

    def __init__(self, model: Detector):
        self.model, self.base = model, math.log(model.base / (1 - model.base))

    def __missing__(self, word: str) -> float:
        share = self.model.base
        for b in _buckets(word.lower()):
            toxic = float(self.model.toxic[b])
            share = (toxic + PRIOR_TEXTS * share) / (toxic + float(self.model.harmless[b]) + PRIOR_TEXTS)
        self[word] = score = math.log(share / (1 - share)) - self.base - WORD_COST
        return score


def best_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs as (first, last, score), in linear time.

    These are the disjoint runs that no longer or shorter run overlapping them
    beats: the best run of the list, then the best of what remains on either
    side, and so on while the score is positive.
    """
    after = np.cumsum(scores)
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, link
    for i in np.flatnonzero(scores > 0).tolist():
        right = float(after[i])
        left, first = right - float(scores[i]), i
        link = len(found) - 1
        while True:
            # The nearest earlier run that starts from a lower sum.
            while link >= 0 and found[link][0] >= left:
                link = found[link][4]
            if link < 0 or found[link][1] >= right:
                break
            left, first = found[link][0], found[link][2]
            del found[link + 1:]
            link = found.pop()[4]
        found.append((left, right, first, i, link))
    return [(first, last, right - left) for left, right, first, last, _ in found]


def _scan(model: Detector) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the column ``text`` by ``n_words`` and ``passages`` (character spans and scores)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            sizes, passages = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = WORD.findall(text)
                sizes.append(len(words))
                runs = best_runs(np.fromiter(map(known.__getitem__, words), float, len(words)))
                # Only texts with a passage are cut again, for its place in the text.
                spans = [m.span() for m in WORD.finditer(text)] if runs else []
                passages.append([
                    {"start": spans[a][0], "end": spans[b][1], "score": score} for a, b, score in runs
                ])
                if len(known) > REMEMBERED:
                    known.clear()
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(sizes, pa.int64()), pa.array(passages, kind)],
                names=[*rest, "n_words", "passages"],
            )

    return scan


def _scanned(texts: DataFrame, model: Detector) -> DataFrame:
    """``texts`` with ``n_words`` and ``passages`` in place of ``text``."""
    rest = StructType([f for f in texts.schema if f.name != "text"])
    return texts.mapInArrow(_scan(model), rest.add("n_words", "long").add("passages", PASSAGE))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and harmless texts of a task per bucket, from ``text`` and ``toxic``."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts[int(toxic.as_py()), list({b for w in words for b in _buckets(w)})] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array(counts[1, used]), pa.array(counts[0, used])],
        names=["bucket", "toxic", "harmless"],
    )


def _chance(model: Detector) -> Column:
    """The standard score that one passage of a harmless text of ``n_words`` reaches by chance."""
    return F.lit(model.log_rate) + F.log(F.greatest("n_words", F.lit(1)).cast("double"))


def _evidence(model: Detector) -> Column:
    """How many times chance all passages of a text together are, as a natural logarithm.

    Harmless text of n words holds about rate * n * exp(-decay * s) passages that
    score s or more, so each passage counts exp(decay * s), once for the text.
    """
    total = F.aggregate(
        "passages", F.lit(1.0), lambda total, p: total + F.exp(F.least(F.lit(model.decay) * p["score"], F.lit(99.0)))
    )
    return F.least(F.log(total) - _chance(model), F.lit(MOST_EVIDENCE))


def _extreme_values(scanned: DataFrame) -> tuple[float, float]:
    """Decay and log rate of the best passage's score in harmless texts.

    Quartiles are used, as a few mislabelled texts would upset the moments: the
    middle half of an extreme-value distribution is 1.5725 / decay wide, and its
    median is (log rate + log n_words + 0.3665) / decay.
    """
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    harmless = stored(
        scanned.where("toxic = 0 AND n_words > 0").select(best.alias("best"), F.log("n_words").alias("words")),
        "harmless",
    )
    quartiles = harmless.agg(F.percentile_approx("best", [0.25, 0.75], 10_000)).first()[0]
    if not quartiles or quartiles[1] <= quartiles[0]:
        return 1.0, 0.0
    decay = 1.5725 / (quartiles[1] - quartiles[0])
    middle = harmless.agg(F.percentile_approx(F.lit(decay) * F.col("best") - F.col("words"), 0.5, 10_000)).first()[0]
    return decay, middle - 0.3665


def _logistic(points: list[tuple[float, float, float]]) -> tuple[float, float]:
    """Intercept and slope for (evidence, toxic texts, harmless texts), by Newton's steps.

    A weak normal prior around the default curve keeps the fit finite when the
    classes do not overlap or one of them is missing.
    """
    start = np.array([Detector.intercept, Detector.slope])
    if not points:
        return float(start[0]), float(start[1])
    x, toxic, harmless = np.array(points, float).T
    design, beta, hold = np.stack([np.ones_like(x), x], 1), start.copy(), np.eye(2) * 0.1
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (toxic - (toxic + harmless) * p) - hold @ (beta - start)
        curve = (design * ((toxic + harmless) * p * (1 - p))[:, None]).T @ design + hold
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 0.1))


def train_detector(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> Detector:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic (1) or harmless (0).

    Three quarters of the labelled texts give the odds of words, the others
    calibrate the scores.  Rows without a key or label teach nothing; a key
    labelled twice counts as toxic if one label says so.  Beyond
    ``max_labelled`` labels a sample by hash of about that size is used, which
    also bounds what is broadcast.  Without any labels every text gets the
    default score.
    """
    marks = stored(
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("__key"))
        .agg((F.max(label) > 0).cast("int").alias("toxic"))
        .withColumn("__draw", F.xxhash64("__key")),
        "labels",
    )
    share = max_labelled / max(1, marks.count())
    if share < 1:
        marks = marks.where(F.pmod(F.shiftright("__draw", 8), F.lit(1_000_000)) < int(share * 1_000_000))
    learn = docs.select(F.col(key).alias("__key"), F.col(text).alias("text")).join(F.broadcast(marks), "__key")
    calibrating = F.pmod("__draw", F.lit(4)) == 0

    counts = (
        learn.where(~calibrating).select("text", "toxic")
        .mapInArrow(_count_buckets, "bucket long, toxic long, harmless long")
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    ).toArrow()  # one row per bucket at most
    held = np.zeros((2, BUCKETS), np.uint32)
    bucket = counts.column("bucket").to_numpy()
    held[0, bucket], held[1, bucket] = counts.column("toxic").to_numpy(), counts.column("harmless").to_numpy()
    n = marks.where(~calibrating).agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    model = Detector(held[0], held[1], (n[0] + 1) / (n[0] + n[1] + 2))

    scanned = stored(_scanned(learn.where(calibrating).select("text", "toxic"), model), "calibration")
    decay, log_rate = _extreme_values(scanned)
    model = Detector(model.toxic, model.harmless, model.base, decay, log_rate)
    # Evidence is a bounded logarithm, so tenths make a few hundred points at most.
    points = scanned.groupBy((F.round(_evidence(model) * 10) / 10).alias("x")).agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).collect()
    return Detector(model.toxic, model.harmless, model.base, decay, log_rate, *_logistic([tuple(p) for p in points]))


def toxic_passages(docs: DataFrame, model: Detector, text: str = "text") -> DataFrame:
    """Every row with ``toxicity`` (0 to 1) and ``toxic_passages`` in place of its text.

    Passages are the spans, in characters, that exceed chance, each with its
    score.  Null and empty texts have none and get the score of a text without
    evidence.  Repeated rows are scored alike; other columns called
    ``toxicity`` or ``toxic_passages`` are replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c not in (text, "toxicity", "toxic_passages")]
    # One struct keeps the rows' own columns apart from those of the scan.
    rows = docs.select(F.struct(F.lit(0), *kept).alias("row"), F.col(text).alias("text"))
    odds = F.lit(model.intercept) + F.lit(model.slope) * _evidence(model)
    return _scanned(rows, model).select(
        *[F.col(f"row.{c}") for c in kept], (1 / (1 + F.exp(-odds))).alias("toxicity"),
        F.filter("passages", lambda p: F.lit(model.decay) * p["score"] > _chance(model)).alias("toxic_passages"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each of the ``documents`` is toxic; a fifth of the labels teaches nothing."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxic_passages(docs, train_detector(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages",
    )
