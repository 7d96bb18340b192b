"""Warehouse tables on Parquet, published as whole versions.

Parquet files cannot be updated in place, so every write produces a new version
folder. Versions become current only after they are written and validated, by one entry
in the warehouse's log, so a failed write leaves the previous tables readable and tables
published together appear together. Rows can also be appended: the table then consists of the folders
of several versions until it is next written as a whole. Likewise single partitions can be replaced:
the others stay the files that they were. Several tables can be written in one pass;
their versions then lie side by side in a shared folder. One writer per warehouse is assumed.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: One row per table that an entry makes current; a NULL version drops the table.
LOG_SCHEMA = "table_name string, version string, table_schema string, published_ns long"
#: Between a version and the one partition of it that is meant.
PARTITION_MARK = "//"
#: How Spark names the folder of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_published"
        self._database = f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        # Version and schema of the tables looked up or committed so far.
        self._current: dict[str, tuple[str, str]] = {}
        # Version folders that this store wrote itself and may remove once superseded.
        self._written: dict[str, list[str]] = defaultdict(list)
        self._appending = threading.Lock()

    def _published(self) -> dict[str, tuple[str, str]]:
        """Version and schema of every current table, from the log."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self._log)
            newest = log.groupBy("table_name").agg(F.max_by(F.struct("version", "table_schema"), "published_ns").alias("t"))
            rows = newest.select("table_name", "t.*").filter("version is not null").collect()
        except Exception as exc:  # no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return {r.table_name: (r.version, r.table_schema) for r in rows}

    def tables(self) -> list[str]:
        """Names of all current tables."""
        self._current = self._published()
        return sorted(self._current)

    def exists(self, name: str) -> bool:
        if name not in self._current:
            self._current = self._published()
        return name in self._current

    def _folders(self, name: str) -> dict[str, list[str]]:
        """Version folders that hold the table's rows, each with its current partitions, or none if all are current."""
        folders = defaultdict(list)
        for entry in self._current[name][0].split(","):
            version, _, partition = entry.partition(PARTITION_MARK)
            folders[version] += [partition] if partition else []
        return folders

    def _path(self, name: str, version: str) -> str:
        return f"{self.root}/{version}" if "/" in version else f"{self.root}/{name}/{version}"

    def locations(self, name: str) -> list[str]:
        """Folders of the table's current rows; several if rows were appended or partitions replaced."""
        if not self.exists(name):
            return []
        found = [(self._path(name, version), partitions) for version, partitions in self._folders(name).items()]
        return [location for path, partitions in found for location in ([f"{path}/{p}" for p in partitions] or [path])]

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        # The stored schema also reads a table without rows, which may have no files.
        schema = StructType.fromJson(json.loads(self._current[name][1]))
        if self._is_analyzed(name):
            return self.spark.table(self._catalog_name(name, self._current[name][0])).select(schema.names)
        parts = []
        for version, partitions in self._folders(name).items():
            path = self._path(name, version)
            reader = self.spark.read.schema(schema).option("basePath", path)
            parts.append(reader.parquet(*([f"{path}/{p}" for p in partitions] or [path])).select(schema.names))
        return reduce(DataFrame.unionByName, parts)

    def write_version(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> tuple[str, str]:
        """Write ``df`` as a new, not yet current, version of ``name``; returns the version and its schema."""
        version = new_version()
        path = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written[name].append(path)
        writer.parquet(path)
        if validate is not None:
            validate(self.spark.read.schema(df.schema).parquet(path))
        return version, df.schema.json()

    def write_together(self, rows: DataFrame, columns: dict[str, list[str]], partition_by: list[str]) -> dict[str, tuple[str, str]]:
        """Write new, not yet current, versions of several tables in one pass over ``rows``.

        The column ``table_name`` says which table a row goes to, and ``columns`` which
        columns each table has. Rows are written where they are, since moving them all would
        cost more than the write; so each task adds a file to every partition it has rows of.
        """
        shared = f"_together/{new_version()}"
        keys = ["table_name", *partition_by]
        rows.write.partitionBy(*keys).parquet(f"{self.root}/{shared}")
        versions = {}
        for name, chosen in columns.items():
            versions[name] = (f"{shared}/table_name={name}", rows.select(chosen).schema.json())
            path = f"{self.root}/{versions[name][0]}"
            # A table without rows has no folder yet.
            self._file_system(path).mkdirs(self.spark._jvm.org.apache.hadoop.fs.Path(path))
            self._written[name].append(path)
        return versions

    def _file_system(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def append_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, str]:
        """Write ``df`` as more rows of ``name``, not yet current; returns the version that has old and new rows."""
        return self.appended(name, self.write_version(name, df, partition_by))

    def appended(self, name: str, written: tuple[str, str]) -> tuple[str, str]:
        """The version that has the current rows of ``name`` and those of a written version."""
        version, schema = written
        return (f"{self._current[name][0]},{version}" if self.exists(name) else version), schema

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: list) -> DataFrame:
        """Make ``df`` the table's rows in the partitions whose ``column`` is one of ``values``; the others keep their files.

        The table must be partitioned by ``column`` alone. Partitions without rows in ``df`` go.
        """
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        replaced = {f"{column}={NULL_PARTITION if v is None else v}" for v in values}
        kept = []
        for version, partitions in self._folders(name).items():
            found = partitions or self._partitions(self._path(name, version))
            left = [p for p in found if p not in replaced]
            kept += [version] if not partitions and left == found else [f"{version}{PARTITION_MARK}{p}" for p in left]
        schema = StructType.fromJson(json.loads(self._current[name][1]))
        version, _ = self.write_version(name, df.select(schema.names), [column])
        self.commit({name: (",".join([*kept, version]), self._current[name][1])})
        return self.read(name)

    def _partitions(self, path: str) -> list[str]:
        """Names of the partition folders in a version folder."""
        listed = self._file_system(path).listStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path))
        return sorted(f.getPath().getName() for f in listed if f.isDirectory() and "=" in f.getPath().getName())

    def read_version(self, version: tuple[str, str], name: str = "") -> DataFrame:
        """Rows of a written version, current or not; one that ``write_together`` wrote needs no ``name``."""
        schema = StructType.fromJson(json.loads(version[1]))
        return self.spark.read.schema(schema).parquet(self._path(name, version[0])).select(schema.names)

    def commit(self, versions: dict[str, tuple[str, str]], dropped: list[str] | None = None) -> None:
        """Make written versions current and drop other tables, all by one log entry."""
        with self._appending:
            now = time.time_ns()
            rows = [(name, *written, now) for name, written in versions.items()]
            rows += [(name, None, None, now) for name in dropped or []]
            # A single file, so readers see the whole entry or none of it.
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log)
            self._current = {k: v for k, v in self._current.items() if k not in (dropped or [])} | versions

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name``, make it current once valid, and read it back."""
        self.commit({name: self.write_version(name, df, partition_by, validate)})
        return self.read(name)

    def publish_all(
        self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
        dropped: list[str] | None = None,
    ) -> None:
        """Write every table first, then make them all current at once."""
        parts = partition_by or {}
        self.commit(run_concurrently({name: (lambda n=name, d=df: self.write_version(n, d, parts.get(n)))
                                      for name, df in tables.items()}), dropped)

    def remove_superseded(self) -> dict[str, tuple[int, int]]:
        """Delete versions that this store wrote and that are not current; files and bytes freed per table.

        Versions written by other runs stay: a reader may still use them.
        """
        freed = {}
        for name, paths in list(self._written.items()):
            current, old = self.locations(name), []
            for path in paths:
                if any(location.startswith(f"{path}/") for location in current):
                    # Only some of its partitions were replaced.
                    old += [f"{path}/{p}" for p in self._partitions(path) if f"{path}/{p}" not in current]
                elif path not in current:
                    old.append(path)
            sizes = [data_files(self.spark, path).agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first() for path in old]
            for path in old:
                self._file_system(path).delete(self.spark._jvm.org.apache.hadoop.fs.Path(path), True)
                if path in paths and "=" not in path.rsplit("/", 1)[1]:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(name, path.rsplit('/', 1)[1])}")
            self._written[name] = [path for path in paths if path not in old]
            freed[name] = (sum(s[0] for s in sizes), sum(s[1] for s in sizes))
        return freed

    def _catalog_name(self, name: str, version: str) -> str:
        """Name of a version in Spark's catalog; the database stands for this warehouse's folder alone."""
        return f"{self._database}.{name}_{version.replace('-', '_')}"

    def _is_analyzed(self, name: str) -> bool:
        version = self._current[name][0]
        return not set(version) & set(",/") and self.spark.catalog.tableExists(self._catalog_name(name, version))

    def _quoted(self, path: str) -> str:
        """An absolute path as a SQL string."""
        full = self._file_system(path).makeQualified(self.spark._jvm.org.apache.hadoop.fs.Path(path)).toString()
        return "'" + full.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def analyze(self, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Gather row counts and column statistics of a table for Spark's planner, and read the table with them.

        The current version is entered in Spark's catalog, where its statistics are kept; later
        reads of this version use them, in any session that shares the catalog. The table must have been
        published as a whole, with the same ``partition_by``. Its next version starts without statistics.
        """
        if not self._is_analyzed(name):
            (path,), version = self.locations(name), self._current[name][0]
            schema = StructType.fromJson(json.loads(self._current[name][1]))
            table, columns = self._catalog_name(name, version), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {self._quoted(f'{self.root}/_catalog')}")
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION {self._quoted(path)}")
            if partition_by:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
        return self.read(name)

    def row_counts(self, names: list[str]) -> dict[str, int]:
        """Rows of each current table, counted in one job."""
        parts = [self.read(n).select(F.lit(n).alias("table_name")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        counts = {r[0]: r[1] for r in out.groupBy("table_name").count().collect()}
        return {name: counts.get(name, 0) for name in names}


def new_version() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Run independent Spark actions from threads so small jobs share the cluster's cores."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def data_files(spark: SparkSession, *folders: str) -> DataFrame:
    """``path`` and ``length`` of every Parquet file below some folders, from the listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return files.load(list(folders)).select("path", "length")
