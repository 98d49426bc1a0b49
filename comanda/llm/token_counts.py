"""Token counts of the fields and sections of documents, from one encoding of the whole.

Encoding parts on their own gives other tokens than the model sees.  Here a
document is encoded once, its tokens are mapped to the text they cover, and
these spans are joined with the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.bpe import default_vocabulary, encoder, text_batches


def section_tokens(docs: DataFrame, vocabulary: str, text: str, ends: str, names: Sequence[str]) -> DataFrame:
    """Replace ``text`` and ``ends`` by one row per section: ``section``, ``n_tokens``, ``n_crossing``.

    ``ends`` is an array with the character position where each section ends;
    sections follow one another from the start of the text.  A token belongs to
    the section of its first character, so the counts add up to the document's;
    ``n_crossing`` counts those that reach into a later section.  Null texts
    have no tokens; other columns are kept, whatever their names.
    """
    kept = [c for c in docs.columns if c not in (text, ends)]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(0).alias("none"))
    source = docs.select(F.monotonically_increasing_id().alias("n"), row.alias("row"), F.col(ends), F.col(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            tokens, crossing = [], []
            for rows in text_batches(iter([batch.select([2, 3])])):
                ids, at = bpe.encode([r[1] for r in rows])
                for (cuts, whole), a, b in zip(rows, at[:-1], at[1:]):
                    close = np.cumsum(bpe.id_bytes[ids[a:b]])
                    spans = zip([0, *(cuts or [])], cuts or [0] * len(names))
                    ends_at = np.cumsum([len(whole[x:y].encode()) for x, y in spans])
                    # Tokens that begin before a section's end, and those that end by then.
                    begun = np.searchsorted(close, ends_at, side="left") + 1
                    begun = np.where(ends_at > 0, np.minimum(begun, b - a), 0)
                    over = np.searchsorted(close, ends_at, side="right")
                    tokens.append(np.diff(begun, prepend=0))
                    crossing.append(np.where(tokens[-1] > 0, begun - over, 0))
            counts = [pa.array([x.tolist() for x in found], pa.list_(pa.int64())) for found in (tokens, crossing)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *counts], ["row", "tokens", "crossing"])

    kind = source.schema["row"].dataType.simpleString()
    counted = source.mapInArrow(count, f"row {kind}, tokens array<long>, crossing array<long>")
    sections = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("section"), "tokens", "crossing")
    found = counted.select("row", F.explode(sections).alias("s"))
    return found.select(
        *[F.col(f"row.`{c}`") for c in kept], F.col("s")["section"].alias("section"),
        F.col("s")["tokens"].alias("n_tokens"), F.col("s")["crossing"].alias("n_crossing"),
    )


def field_tokens(
    docs: DataFrame, vocabulary: str, fields: Sequence[str], key: str = "doc_id", separator: str = "\n"
) -> DataFrame:
    """Tokens of every field when a row's fields are written as one text, a separator after each.

    The separator counts with the field before it; a null field is empty.
    """
    parts = [F.concat(F.coalesce(F.col(f).cast("string"), F.lit("")), F.lit(separator)) for f in fields]
    ends = [sum((F.length(p) for p in parts[: i + 1]), F.lit(0)) for i in range(len(parts))]
    rendered = docs.select(key, F.concat(*parts).alias("__text"), F.array(*ends).alias("__ends"))
    return section_tokens(rendered, vocabulary, "__text", "__ends", fields)


def document_field_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens that source, language and body of every document add to its training text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return field_tokens(docs, vocabulary or default_vocabulary(), ["source", "lang", "text"])
