"""Stored layers: bronze, silver and gold tables, the audit log and the progress record.

A table is a folder of Parquet runs and a folder of states. A run holds the rows of one write, in partition folders
such as ``load_date=2026-06-01``; a state is a small file that lists the partition folders that make up the table, with its schema.
A write stores its run first and then its state, so it takes effect in one step however many days it
touches, and a stop at any point leaves the state before. Files that a write doesn't replace stay as they are.
Audit events and finished load days are appended.

What a write replaced is removed if this object wrote it; runs of earlier sessions stay until they are removed by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.tables import LOG_SCHEMA

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("landed_rows", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

COMPRESSION = "zstd"  # payloads take half the space that they take with the default


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _partition_text(value) -> str:
    """A date, boolean or null as partition folders name it."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value).lower()


class Warehouse:
    """The stored tables of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        self._own = threading.local()  # what each thread has staged
        self._appending = threading.Lock()
        # Tables have hundreds of small folders. By default, each is listed by a task of its own.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
        # A task writes few partitions, so their files can be open side by side. Otherwise, whole payloads are sorted first.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")

    # --- states ---------------------------------------------------------------------------

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _file_system(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _matching(self, pattern: str) -> list[str]:
        fs, found = self._file_system(pattern)
        return sorted(status.getPath().toString() for status in fs.globStatus(found) or [])

    def _state(self, layer: str, name: str) -> dict | None:
        """The newest state: ``schema``, the partition columns ``by``, and the ``parts`` relative to the table's folder."""
        states = self._matching(f"{self.path(layer, name)}/states/*.json")
        if not states:
            return None
        fs, file = self._file_system(states[-1])
        stream = fs.open(file)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _switch(self, layer: str, name: str, state: dict) -> None:
        """Makes a state the newest one. Its file appears whole, under its name, or not at all."""
        base, before = self.path(layer, name), self._state(layer, name)
        file = f"{base}/states/{time.time_ns():020d}.json"
        fs, unfinished = self._file_system(f"{file}.unfinished")
        stream = fs.create(unfinished)
        stream.write(bytearray(json.dumps(state), "utf-8"))
        stream.close()
        fs.rename(unfinished, self._file_system(file)[1])
        for part in set(before["parts"] if before else []).difference(state["parts"]):
            if f"{base}/{part.split('/')[0]}" in self._written:
                fs.delete(self._file_system(f"{base}/{part}")[1], True)

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._matching(f"{self.path(layer, name)}/states/*.json"))

    # --- reads ----------------------------------------------------------------------------

    def read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """A stored table, in the column order it was written with or in that of ``columns``."""
        if layer == "log":
            df = self.spark.read.parquet(self.path(layer, name))
            return df.select(*columns) if columns else df
        state = self._state(layer, name)
        if state is None:
            raise FileNotFoundError(f"there is no stored table {layer}/{name}")
        schema = T.StructType.fromJson(state["schema"])
        if not state["parts"]:
            return self.spark.createDataFrame([], schema).select(*columns or schema.names)
        base = self.path(layer, name)
        files = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{part}" for part in state["parts"]])
        return files.select(*columns or schema.names)

    def try_read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame | None:
        """A stored table, or None when it does not exist or cannot be read."""
        try:
            df = self.read(layer, name, columns)
            df.schema  # resolves the files now
            return df
        except (AnalysisException, FileNotFoundError):
            return None

    def count(self, layer: str, name: str) -> int | None:
        df = self.try_read(layer, name)
        return None if df is None else df.count()

    # --- writes ---------------------------------------------------------------------------

    def _write_run(self, df: DataFrame, layer: str, name: str, by: list[str], gathered: bool = False) -> list[str]:
        """Stores rows as a new run; returns its partition folders.

        Unless they are ``gathered`` already, rows are rebalanced on the partition columns first, so each
        partition is written by few tasks (the adaptive planner splits oversized ones).
        """
        run = f"run={time.time_ns():020d}"
        folder = f"{self.path(layer, name)}/{run}"
        self._written.add(folder)
        if not by:
            df.write.parquet(folder, compression=COMPRESSION)
            return [run]
        (df if gathered else df.hint("rebalance", *by)).write.partitionBy(*by).parquet(folder, compression=COMPRESSION)
        found = self._matching("/".join([folder, *[f"{column}=*" for column in by]]))
        return [f"{run}/{'/'.join(path.split('/')[-len(by) :])}" for path in found]

    def overwrite(self, df: DataFrame, layer: str, name: str, by: tuple[str, ...] = ("load_date",), gathered: bool = False) -> None:
        """Replaces a table's data and schema. A table without rows is stored, too.

        ``gathered`` rows come from files that hold few partitions each, and are written as they are read.
        """
        parts = self._write_run(df, layer, name, list(by), gathered)
        self._switch(layer, name, {"schema": df.schema.jsonValue(), "by": list(by), "parts": parts})

    def update(self, df: DataFrame, layer: str, name: str, replaced: Iterable[tuple] = (), gathered: bool = False) -> None:
        """Adds rows to a table in new files, in place of the partitions that ``replaced`` gives by their values.

        ``df`` may be derived from the table itself, whose files stay until the new state holds. Rows only filtered from it are ``gathered``.
        """
        state = self._state(layer, name)
        gone = {"/".join(f"{c}={_partition_text(v)}" for c, v in zip(state["by"], values, strict=True)) for values in replaced}
        kept = [part for part in state["parts"] if part.partition("/")[2] not in gone]
        columns = T.StructType.fromJson(state["schema"]).names
        self._switch(layer, name, state | {"parts": kept + self._write_run(df.select(*columns), layer, name, state["by"], gathered)})

    def leftovers(self, layer: str, name: str) -> list[str]:
        """Folders with rows that the table no longer lists: what earlier sessions replaced, or a stop left unfinished."""
        state = self._state(layer, name)
        found = self._matching("/".join([self.path(layer, name), "run=*", *["*=*"] * len(state["by"])]))
        return [folder for folder in found if not any(folder.endswith(f"/{part}") for part in state["parts"])]

    # --- intermediate results ---------------------------------------------------------------

    @contextmanager
    def staging(self) -> Iterator[None]:
        """What is staged inside this block goes when the outermost one ends."""
        self._own.depth = getattr(self._own, "depth", 0) + 1
        try:
            yield
        finally:
            self._own.depth -= 1
            while not self._own.depth and getattr(self._own, "staged", None):
                fs, folder = self._file_system(self._own.staged.pop())
                fs.delete(folder, True)

    def staged(self, df: DataFrame, *by: str) -> DataFrame:
        """Stores an intermediate result beside the tables, so that it is computed once and lost executors cost little.

        With ``by``, rows that agree in these columns lie in few files.
        """
        folder = f"{self.root}/staged/{time.time_ns():020d}-{threading.get_ident()}"
        self._own.staged = [*getattr(self._own, "staged", []), folder]
        (df.hint("rebalance", *by) if by else df).write.parquet(folder, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(folder)

    # --- audit log ------------------------------------------------------------------------

    def _append(self, rows: list[tuple], schema: T.StructType, name: str) -> None:
        """Appends a few rows to a log table, one thread at a time: writes to one folder would remove each other's unfinished files."""
        with self._appending:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path("log", name))

    def log(self, events: list[tuple[str, str, int | None, str, str]], at: dt.datetime | None = None) -> None:
        """Appends audit events (resource, layer, records_count, status, message)."""
        at = at or utc_now()
        rows = [(at, r, layer, n, status, msg) for r, layer, n, status, msg in events]
        self._append(rows, LOG_SCHEMA, "pipeline_log")

    def audit_log(self) -> DataFrame | None:
        return self.try_read("log", "pipeline_log")

    # --- progress -------------------------------------------------------------------------

    def mark_finished(self, layers: tuple[str, ...], resource: str, taken: dict[dt.date, int]) -> None:
        """Records load days whose results are stored for some layers of a resource type, with the landed rows taken from each."""
        if not taken:
            return
        now = utc_now()
        rows = [(layer, resource, day, n, now) for layer in layers for day, n in taken.items()]
        self._append(rows, PROGRESS_SCHEMA, "progress")

    def finished(self, layer: str, resource: str) -> dict[dt.date, int]:
        """The load days recorded as finished for a layer and resource type, with the landed rows taken from each."""
        progress = self.try_read("log", "progress")
        if progress is None:
            return {}
        own = progress.where((F.col("layer") == layer) & (F.col("resource_type") == resource))
        return {row["load_date"]: row["n"] for row in own.groupBy("load_date").agg(F.sum("landed_rows").alias("n")).collect()}
