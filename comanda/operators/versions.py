"""Stored tables that change together or not at all.

Under one folder lie

* ``<table>/version=<version>/``: the files that a change wrote, for a whole
  table or, under ``<column>=<part>/``, for the parts of it that changed;
* ``published``: after every finished change, the version that holds each table
  or part, written last and as a single file.

Nothing is ever overwritten.  A change that stops anywhere leaves the tables as
they were, so it can simply be repeated, and whoever is reading keeps the files
they began with.  Versions that ``published`` no longer names stay until the
owner of the folder removes them.  One change may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.incremental import read_if_exists

VERSION = "version"
_PUBLISHED = f"{VERSION} string, table_name string, part string, held_in string"


class VersionedTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._version: str | None = None
        self._changed: dict[tuple[str, str], str] = {}

    def _held(self) -> tuple[str | None, dict[tuple[str, str], str]]:
        """The last finished change, and the version that holds each part; a row per part of every table."""
        published = read_if_exists(self.spark, f"{self.folder}/published")
        if published is None:
            return None, {}
        last = published.agg(F.max(VERSION)).first()[0]
        rows = published.where(F.col(VERSION) == last).collect()
        return last, {(r.table_name, r.part): r.held_in for r in rows}

    @contextmanager
    def change(self) -> Iterator[None]:
        """Everything written inside is published at the end, or nothing if an error ends it."""
        last, held = self._held()
        number = int(last.split("-")[0]) + 1 if last else 1
        self._version, self._changed = f"{number:010d}-{uuid.uuid4().hex[:8]}", held
        try:
            yield
            rows = [(self._version, table, part, version) for (table, part), version in self._changed.items()]
            self.spark.createDataFrame(rows, _PUBLISHED).coalesce(1).write.mode("append").parquet(
                f"{self.folder}/published"
            )
        finally:
            self._version, self._changed = None, {}

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame | None:
        """The table, or only some parts of it; None where nothing is stored.

        Inside a change, what it has written so far counts.
        """
        held = self._changed if self._version else self._held()[1]
        wanted = None if parts is None else set(map(str, parts))
        root = f"{self.folder}/{table}"
        paths = []
        for (name, part), version in held.items():
            if name == table and (wanted is None or part.split("=")[-1] in wanted):
                paths.append(f"{root}/{VERSION}={version}/{part}".rstrip("/"))
        if not paths:
            return None
        return self.spark.read.option("basePath", root).parquet(*paths).drop(VERSION)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        rows.write.parquet(f"{self.folder}/{table}/{VERSION}={self._version}")
        self._changed[table, ""] = self._version

    def replace_parts(self, table: str, rows: DataFrame, column: str, parts: Iterable[object]) -> None:
        """Store ``rows`` as the named parts of the table, which have rows each; other parts stay.

        A part is all rows with one value of ``column``.
        """
        # Every task writes its own rows of a part: sending them to one writer first would shuffle the whole table again.
        rows.write.partitionBy(column).parquet(f"{self.folder}/{table}/{VERSION}={self._version}")
        for part in parts:
            self._changed[table, f"{column}={part}"] = self._version
