"""Stored tables of a pipeline: raw layer, staging views, versioned marts.

Layout under one root folder (any Hadoop-compatible URI):

* ``raw/<table>``: the all-text raw layer, replaced on each load. Its commit
  log notes when a load begins and when it is complete, so a table that a
  stopped load left half written is never taken for a loaded one.
* ``<layer>/<table>/build=<version>``: tables written as whole new versions
  (marts, merged tables). A version becomes visible only once a row naming it
  is appended to ``<layer>/_commits``; readers resolve the newest committed
  version, so a stopped write is never seen and tables committed together
  switch together.
* ``runs``: the run history, one appended row per step.

Versioned tables can also be read by name. Their views take the version from
one more view, ``current_<layer>``, so a single statement switches all names.

Staging views are catalogue views ``WITH SCHEMA EVOLUTION`` over the raw
folders, so they follow a raw table whose columns change. Views live in one
catalogue database per warehouse, so two warehouses never share a name.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources import fs

RAW = "raw"
MARTS = "marts"
LOADING, LOADED = "loading", "loaded"
#: Mark of a commit row that gives a version up.
GIVEN_UP = "given up"
#: Stored tables are mostly text and repeated keys, which this codec packs well.
COMPRESSION = "zstd"
#: Partition column that tells the stored versions of a table apart.
BUILD = "build"
COMMIT_SCHEMA = "version string, seq long, tables array<string>, mark string"


@dataclass(frozen=True)
class Commit:
    version: str
    seq: int
    tables: tuple[str, ...]
    mark: str | None


class Warehouse:
    """Stored tables of one pipeline, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"gatehouse_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"
        #: Folders that this object wrote, by layer and version.
        self._written: dict[tuple[str, str], list[str]] = {}
        #: Greatest ``seq`` that this object read or wrote, by layer.
        self._last_seq: dict[str, int] = {}

    # -- plain tables ---------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_namespace(self, layer: str) -> None:
        """Create the layer's folder if absent."""
        fs.mkdirs(self.spark, f"{self.root}/{layer}")

    def exists(self, layer: str, name: str) -> bool:
        """True once the table's folder holds data files."""
        return any(not n.startswith(("_", ".")) for n in fs.list_names(self.spark, self.path(layer, name)))

    def replace(self, layer: str, name: str, df: DataFrame) -> int:
        """Replace a table with ``df``; returns the rows written, counted during the write."""
        obs = Observation(f"written_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            self.path(layer, name), compression=COMPRESSION
        )
        return int(obs.get["rows"])

    def append(self, layer: str, name: str, df: DataFrame) -> int:
        obs = Observation(f"appended_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            self.path(layer, name), compression=COMPRESSION
        )
        return int(obs.get["rows"])

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def drop(self, layer: str, name: str) -> bool:
        """Remove a table this pipeline wrote; succeeds when it is already gone."""
        return fs.delete(self.spark, self.path(layer, name))

    # -- loads noted in a layer's log ---------------------------------------
    @contextmanager
    def loading(self, layer: str, tables: Sequence[str]) -> Iterator[None]:
        """Note that ``tables`` are being replaced, and, unless the body fails, that they are complete."""
        self.commit(layer, "", list(tables), mark=LOADING)
        yield
        self.commit(layer, "", list(tables), mark=LOADED)

    def loaded(self, layer: str) -> set[str]:
        """Tables whose last load was completed."""
        last = {table: commit.mark for commit in self.commits(layer) for table in commit.tables}
        return {table for table, mark in last.items() if mark == LOADED}

    # -- views ----------------------------------------------------------
    def view_name(self, view: str) -> str:
        """A view's full name, in this warehouse's own catalogue database."""
        return f"{self.database}.{view}"

    def register_view(self, view: str, path: str) -> None:
        """A catalogue view over a stored folder that follows its current columns."""
        self.register_sql_view(view, f"SELECT * FROM parquet.`{path}`")

    def register_sql_view(self, view: str, sql: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(view)} WITH SCHEMA EVOLUTION AS {sql}")

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"DROP VIEW IF EXISTS {self.view_name(view)}")

    # -- versioned tables -------------------------------------------------
    def _commits_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_commits"

    def version_path(self, layer: str, version: str, name: str) -> str:
        return f"{self.path(layer, name)}/{BUILD}={version}"

    def new_version(self) -> str:
        return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    def write_version(self, layer: str, version: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one table of a version that is not yet visible."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.setdefault((layer, version), []).append(self.version_path(layer, version, name))
        writer.parquet(self.version_path(layer, version, name), compression=COMPRESSION)

    def commit(self, layer: str, version: str, tables: list[str], mark: str | None = None) -> Commit:
        """Make a written version visible for ``tables``: one appended row switches them all.

        It comes after every commit known here, even if the clock was set back since.
        """
        seq = self._last_seq[layer] = max(time.time_ns(), self._last_seq.get(layer, 0) + 1)
        row = self.spark.createDataFrame(
            [(version, seq, list(tables), mark)],
            COMMIT_SCHEMA,
        )
        row.coalesce(1).write.mode("append").parquet(self._commits_path(layer))
        return Commit(version, seq, tuple(tables), mark)

    def commits(self, layer: str) -> list[Commit]:
        """All commits of a layer, oldest first; none if a job stopped during the very first one."""
        path = self._commits_path(layer)
        if not fs.exists(self.spark, path):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()
        self._last_seq[layer] = max([self._last_seq.get(layer, 0), *(int(r["seq"]) for r in rows)])
        return [Commit(r["version"], int(r["seq"]), tuple(r["tables"]), r["mark"]) for r in sorted(rows, key=lambda r: r["seq"])]

    def latest_commit(self, layer: str, table: str | None = None) -> Commit | None:
        """The newest commit of a layer (that includes ``table``, if given)."""
        return next((c for c in reversed(self.commits(layer)) if table is None or table in c.tables), None)

    def read_current(self, layer: str, name: str) -> DataFrame:
        """The newest committed version of a table."""
        commit = self.latest_commit(layer, name)
        if commit is None:
            raise LookupError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(self.version_path(layer, commit.version, name))

    def read_together(self, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Several tables as one commit left them, so that a commit in between never mixes old and new."""
        commit = self._newest_with(layer, names)
        if commit is None:
            raise LookupError(f"no committed version of {', '.join(names)} in {layer} under {self.root}")
        return {n: self.spark.read.parquet(self.version_path(layer, commit.version, n)) for n in names}

    def has_current(self, layer: str, name: str) -> bool:
        return self.latest_commit(layer, name) is not None

    def publish(self, layer: str, names: Sequence[str]) -> None:
        """Let the views ``names`` show the newest commit that holds all of these tables.

        The views filter on the version that ``current_<layer>`` gives, and replacing that one view
        switches them together; Spark looks it up once per query, so one query never mixes versions.
        It stands first in the join, so that a version's files are listed after it was chosen. A
        table must keep its columns from version to version. Without such a commit nothing changes.
        """
        commit = self._newest_with(layer, names)
        if commit is None:
            return
        pointer = self.view_name(f"current_{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT '{commit.version}' AS {BUILD}")
        for name in names:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.view_name(name)} AS SELECT stored.* EXCEPT ({BUILD}) "
                f"FROM {pointer} AS chosen JOIN parquet.`{self.path(layer, name)}` AS stored ON stored.{BUILD} = chosen.{BUILD}"
            )

    def _newest_with(self, layer: str, names: Sequence[str]) -> Commit | None:
        return next((c for c in reversed(self.commits(layer)) if set(names) <= set(c.tables)), None)

    def replace_versioned(
        self,
        layer: str,
        tables: Mapping[str, DataFrame],
        mark: str | None = None,
        partition_by: Mapping[str, list[str]] | None = None,
    ) -> Commit:
        """Write every table as a new version, then switch readers to all of them at once."""
        version = self.new_version()
        for name, df in tables.items():
            self.write_version(layer, version, name, df, (partition_by or {}).get(name))
        return self.commit(layer, version, list(tables), mark)

    # -- how long versions stay ---------------------------------------------
    def retained(self, layer: str, keep: int) -> list[Commit]:
        """The newest commit of each of the ``keep`` newest marks, oldest first."""
        if keep < 1:
            raise ValueError("keep at least one version")
        commits = self.commits(layer)
        given_up = {c.version for c in commits if c.mark == GIVEN_UP}
        newest = {c.mark: c for c in commits if c.version not in given_up}
        return sorted(newest.values(), key=lambda c: c.seq)[-keep:]

    @contextmanager
    def reading(self, layer: str, version: str) -> Iterator[None]:
        """Keep a version's files in place while the body reads them; LookupError if it was given up before.

        A reader leaves its note before it looks at the log, and :meth:`expire` writes the log before it
        looks for notes, so one of the two always sees the other.
        """
        note = f"{self._notes_path(layer, version)}/{uuid.uuid4().hex}"
        fs.mkdirs(self.spark, note)
        try:
            if any(c.version == version and c.mark == GIVEN_UP for c in self.commits(layer)):
                raise LookupError(f"version {version} of {layer} was given up")
            yield
        finally:
            fs.delete(self.spark, note)

    def expire(self, layer: str, keep: int) -> list[str]:
        """Give up the versions that :meth:`retained` leaves out; those whose files are deleted now.

        Only files that this object wrote are deleted, and those of a version being read at the first
        call after its last reader is done. Files of versions from earlier runs stay until an operator
        removes them; no reader starts on them any more.
        """
        kept = {c.version for c in self.retained(layer, keep)}
        commits = self.commits(layer)
        outdated = dict.fromkeys(c.version for c in commits if c.version not in kept)
        given_up = {c.version for c in commits if c.mark == GIVEN_UP}
        deleted = []
        for version in outdated:
            if version not in given_up:
                self.commit(layer, version, [], GIVEN_UP)
            if (layer, version) in self._written and not fs.list_names(self.spark, self._notes_path(layer, version)):
                for path in self._written.pop((layer, version)):
                    fs.delete(self.spark, path)
                deleted.append(version)
        return deleted

    def _notes_path(self, layer: str, version: str) -> str:
        return f"{self.root}/{layer}/_readers/{version}"


def view_text(spark: SparkSession, view: str) -> str | None:
    """The SQL text of a catalogue view, or None if there is no such view."""
    if not spark.catalog.tableExists(view):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {view}").collect():
        if row["col_name"] == "View Text":
            return row["data_type"]
    return None


class repointed_view:
    """Re-point a catalogue view at other SQL, and restore its definition on exit.

    If the view did not exist before, it is dropped on exit.
    """

    def __init__(self, spark: SparkSession, view: str, sql: str):
        self.spark, self.view, self.sql = spark, view, sql
        self.original: str | None = None

    def __enter__(self) -> "repointed_view":
        self.original = view_text(self.spark, self.view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} WITH SCHEMA EVOLUTION AS {self.sql}")
        return self

    def __exit__(self, *exc) -> None:
        if self.original is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.view}")
        else:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} WITH SCHEMA EVOLUTION AS {self.original}")
