"""Rule-based quality filter: one projection of text ratios against a table of thresholds."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Frequent function words of the corpus languages (English, French, German, Spanish).
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "was", "for", "on", "with", "as", "by", "at",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "du", "est", "dans", "pour",
    "der", "die", "und", "den", "das", "ist", "von", "zu", "mit", "im", "als", "für",
    "el", "los", "se", "del", "las", "por", "con", "una", "para", "su", "y", "a",
)
#: Metric, least and greatest accepted value; None leaves that side open.  Every rule must hold.
RULES = (
    ("n_words", 10, None),
    ("repeated_word_ratio", None, 0.2),
    ("symbol_ratio", None, 0.1),
    ("mean_word_length", 2.0, 15.0),
    ("duplicate_line_ratio", None, 0.5),
    ("stop_word_ratio", 0.02, None),
)
#: Texts with fewer words than this are too short for a meaningful share of stop words.
STOP_WORD_SAMPLE = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows whose content occurs twice or more, given each window's hash.

    Windows are sorted by (hash, position); one equal to a neighbour is
    repeated.  The covered words are then the sum, over repeated windows in
    text order, of the words up to the next one, at most a window's length.
    """
    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(sorted_windows: Column) -> Column:
        at = lambda i: F.get(sorted_windows, i)["h"]
        return F.filter(
            F.transform(
                sorted_windows,
                lambda w, i: F.when((w["h"] == at(i - 1)) | (w["h"] == at(i + 1)), w["i"]),
            ),
            lambda i: i.isNotNull(),
        )

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(
                starts,
                lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))),
            ),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    # One-element arrays name the intermediate arrays, so that each is computed once.
    named = F.transform(F.array(ranked), lambda r: F.array_sort(repeats(r)))
    repeated = F.get(F.transform(named, covered), F.lit(0))
    # Most texts repeat nothing, which a distinct count shows without sorting.
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeated)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the counts the rules need to every row, computed over the whole text.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_lines`` (with a word); ``n_dup_lines`` (equal to an
    earlier line); ``n_repeat_words`` (words in five-word windows that occur
    twice or more in the text, the first occurrence included);
    ``n_stop_words``.  A null text counts as an empty one: every count is 0.
    """
    words, lines, windows = "__words", "__lines", "__windows"
    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumn(words, F.array_remove(F.split(whole, SPACES), ""))
        .withColumn(lines, F.filter(F.split(whole, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(
            windows,
            F.when(
                F.size(words) >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size(words) - WINDOW),
                    lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": _repeat_words(F.col(windows)),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        })
        .drop(words, lines, windows)
    )


def _metrics() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "n_words": F.col("n_words").cast("double"),
        "repeated_word_ratio": F.col("n_repeat_words") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "mean_word_length": F.col("word_chars") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "stop_word_ratio": F.when(
            F.col("n_words") >= STOP_WORD_SAMPLE, F.col("n_stop_words") / words
        ).otherwise(1.0),
    }


def passes(rules=RULES) -> Column:
    """The threshold table as one Boolean expression over the counts of ``text_counts``."""
    metrics = _metrics()
    tests = [
        test
        for name, least, greatest in rules
        for test in (
            [metrics[name] >= least] * (least is not None)
            + [metrics[name] <= greatest] * (greatest is not None)
        )
    ]
    return reduce(and_, tests, F.lit(True))


def good_documents(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows whose text passes every rule, with their own columns only.

    Null, empty and very short texts fail the least word count.  Repeated rows
    are judged alike, and columns named like a count do not matter.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    judged = text_counts(docs.select(row, F.col(f"`{text}`").alias("__text")), "__text")
    # A filter would be moved below the counts and compute them anew for every rule; a generator stays here.
    return judged.select(F.inline(F.when(passes(rules), F.array("__row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the corpus.

    ``base_failed`` marks fewer than ten words, or over a fifth of the words in
    repeated windows; ``kept`` is the verdict of the whole threshold table.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_counts(docs).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & passes()).alias("kept")
    )
