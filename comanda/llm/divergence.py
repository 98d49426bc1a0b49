"""How far the sources of a corpus differ in their vocabulary, language by language.

Identical texts are collapsed first: one copy per language remains, with the
number of its copies in each source.  Each remaining text is cut into terms
once, and its counts are added to every source that holds it, times the copies.

Two sources are compared by the sum of differences of their smoothed term
shares.  Most terms are missing from most sources, and all missing terms of a
source have the same share.  So a pair costs only the terms that both hold; the
rest follows from how often each count occurs in either source.  Shares are whole
billionths, so sums are exact and do not depend on their order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.operators.session import stored

#: Letters of any alphabet; everything else in ASCII separates terms.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: A term counts if it occurs in at least this many documents of its language.
MIN_DOCUMENTS = 30
#: Occurrences added to every kept term in every source.
SMOOTHING = 5
SHARES = 1_000_000_000
TOP_TERMS = 50
#: Terms that a task adds up before it passes them on.
HELD_TERMS = 200_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (source, n) for every distinct text of a language.

    Copies are counted before anything moves, so a text that makes up much of the
    corpus never meets in one task.
    """
    rows = docs.select("lang", "source", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    copies = (
        rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    )
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _add_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences per source of every term of a task's texts."""

    def flush() -> pa.RecordBatch:
        entries = [(lang, term, entry) for (lang, term), entry in held.items()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([e[0] for e in entries], pa.string()), pa.array([e[1] for e in entries], pa.string()),
                pa.array([e[2][0] for e in entries], pa.int64()),
                pa.array([list(e[2][1].items()) for e in entries], pa.map_(pa.string(), pa.int64())),
            ],
            names=["lang", "term", "documents", "counts"],
        )

    held: dict[tuple[str, str], tuple[int, dict[str, int]]] = {}
    for batch in batches:
        for lang, text, copies in zip(*(batch.column(c) for c in ("lang", "text", "copies"))):
            lang, copies = lang.as_py(), [(c["source"], c["n"]) for c in copies.as_py()]
            weight = sum(n for _, n in copies)
            lowered = text.as_py().encode().lower().decode()  # bytes: A-Z only
            for term, count in Counter(TERM.findall(lowered)).items():
                documents, counts = held.get((lang, term)) or (0, {})
                for source, n in copies:
                    counts[source] = counts.get(source, 0) + n * count
                held[lang, term] = documents + weight, counts
            if len(held) >= HELD_TERMS:
                yield flush()
                held.clear()
    yield flush()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` for every term in enough documents of its language."""
    parts = distinct_texts(docs).mapInArrow(
        _add_terms, "lang string, term string, documents long, counts map<string, long>"
    )
    # All that follows needs the parts of a term together, so they move only once.
    parts = parts.repartition("lang", "term")
    by_source = parts.select(
        "lang", "term", "documents", F.posexplode(F.map_entries("counts")).alias("at", "entry")
    ).groupBy("lang", "term", F.col("entry.key").alias("source")).agg(
        F.sum("entry.value").alias("n"),
        # A part's documents belong to all its sources together; its first entry carries them.
        F.sum(F.when(F.col("at") == 0, F.col("documents")).otherwise(0)).alias("documents"),
    )
    total = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return by_source.withColumn("documents", total).where(F.col("documents") >= min_documents).select(
        "lang", "source", "term", "n"
    )


def _share(count: str, total: str, terms: str, smoothing: int) -> Column:
    """1 + floor(SHARES * (count + smoothing) / (total + smoothing * terms)), in whole numbers throughout."""
    return F.expr(
        f"1 + (CAST({SHARES} AS DECIMAL(10,0)) * CAST({count} + {smoothing} AS DECIMAL(20,0)))"
        f" div CAST(greatest({total} + {smoothing} * {terms}, 1) AS DECIMAL(20,0))"
    )


def _distances(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` (a before b) and the sum of |share in a - share in b| over all terms.

    ``none`` is a source's share of a term it lacks.  Every term first counts as
    missing from both, then as held by one source alone, and what that gets wrong
    is put right where both hold it.
    """
    a, b = (sizes.select("lang", F.col("source").alias(s), F.col("none").alias(f"{s}_none"), "terms") for s in "ab")
    pairs = a.join(b.drop("terms"), "lang")
    missing = pairs.where("a < b").select("lang", "a", "b", F.expr("terms * abs(a_none - b_none)").alias("part"))
    repeated = shares.groupBy("lang", F.col("source").alias("a"), "share").agg(F.count(F.lit(1)).alias("times"))
    alone = pairs.where("a != b").join(repeated, ["lang", "a"]).select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.expr("times * (abs(share - b_none) - abs(a_none - b_none))").alias("part"),
    )
    x, y = (
        shares.select(
            "lang", "term", F.col("source").alias(s), F.col("share").alias(f"{s}_share"), F.col("none").alias(f"{s}_none")
        ) for s in "ab"
    )
    together = x.join(y, ["lang", "term"]).where("a < b").select(
        "lang", "a", "b",
        F.expr("abs(a_share - b_share) - abs(a_share - b_none) - abs(a_none - b_share) + abs(a_none - b_none)").alias("part"),
    )
    parts = [p.groupBy("lang", "a", "b").agg(F.sum("part").alias("part")) for p in (missing, alone, together)]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("lang", "a", "b").agg(F.sum("part").alias("value"))


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
    min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``part`` is ``pair`` (``item``: another source of the language, ``value``: the
    distance) or ``term`` (``item``: a term that is commoner in the source than in
    the language as a whole, ``value``: by how many billionths; the first
    ``top_terms`` only).  ``rank`` counts from 1, largest value first, ties by item.

    Nulls count as empty strings, so null is a language or source like any other.
    A source without any kept term is still compared.  Repeated rows are documents
    of their own; other columns are ignored.
    """
    known = lambda c, name: F.coalesce(F.col(c), F.lit("")).alias(name)
    rows = docs.select(known(lang, "lang"), known(source, "source"), known(text, "text"))
    counts = stored(term_counts(rows, min_documents), "term-counts")

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"))
    langs = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    sizes = (
        rows.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("none", _share("0", "total", "terms", smoothing))
    )
    sizes = stored(sizes, "source-sizes")
    shares = stored(
        counts.join(sizes, ["lang", "source"]).join(whole, ["lang", "term"]).select(
            "lang", "source", "term", "none", _share("n", "total", "terms", smoothing).alias("share"),
            _share("in_lang", "lang_total", "terms", smoothing).alias("usual"),
        ),
        "shares",
    )

    distances = _distances(shares, sizes)
    both_ways = F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")),
    )).alias("way")
    pairs = distances.select("lang", "value", both_ways).select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")
    terms = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - usual").alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary audit of all ``documents`` by language and source."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
