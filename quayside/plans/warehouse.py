"""A warehouse of versioned Parquet tables with an append-only commit log.

Layout under the warehouse root (any Hadoop-compatible folder the whole cluster can reach):

    <root>/<namespace>/<table>/<version>/part-*.parquet   one folder per written version
    <root>/_commits/*.json                                one file per commit

A version may share a folder of rows that don't change with others, so that a table with many
versions isn't stored as often.

A write goes to a brand-new version folder; only after the Spark job that wrote it has
finished is a commit record appended, in a separate small Spark write. Readers resolve a
table to the newest committed version, so a job stopped mid-write leaves at most an
unreferenced folder behind, never a half-written table. Several tables can be committed in
one record file, which makes the switch of a group of tables atomic. Old versions are kept;
that is also what lets a stopped job be restarted from the last complete version.

The session catalog is only an index: every committed table is registered as an external
Parquet table `<namespace>.<table>` pointing at its current version, and `open` rebuilds that
index from the commit log in a new session. Staging models are session views.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.quayside.warehouse.dir"

RAW = "raw"
ANALYTICS = "analytics"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("bucket_column", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("shared", T.StringType()),
    ]
)


def default_location(spark: SparkSession) -> str:
    """Warehouse root for this session.

    `spark.quayside.warehouse.dir` when set, else a folder inside the shared
    `spark.checkpoint.dir` the cluster names. A local session may also do with a folder inside
    its catalog warehouse (`spark.sql.warehouse.dir`); on a cluster, whose machines may not
    see that one, a missing setting is an error.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return posixpath.join(shared, "quayside-warehouse")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "quayside-warehouse")


def new_version() -> str:
    """Sortable, unique version name: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class TableRef:
    namespace: str
    table: str
    version: str
    path: str
    schema: str | None = None  # JSON of the stored StructType, so reads skip footer inference
    bucket_column: str | None = None  # rows lie in files by the hash of this column
    buckets: int | None = None
    shared: str | None = None  # folder of further rows, which several versions have in common


class Warehouse:
    """Versioned tables under one root, indexed in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[tuple[str, str], TableRef] = {}

    # ------------------------------------------------------------ locations

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, default_location(spark))

    @property
    def commit_log(self) -> str:
        return posixpath.join(self.root, "_commits")

    def stream_checkpoint(self, name: str) -> str:
        """Checkpoint folder of a streaming job, next to the tables it maintains."""
        return posixpath.join(self.root, "_streams", name)

    def version_path(self, namespace: str, table: str, version: str) -> str:
        return posixpath.join(self.root, namespace, table, version)

    # ------------------------------------------------------------ commits

    def _read_commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log)
        except AnalysisException:
            return None

    def refresh(self) -> dict[tuple[str, str], TableRef]:
        """Reload the newest committed version of every table from the commit log.

        The log holds one row per commit of a table, so the collected result is bounded by
        the number of tables, not by the data.
        """
        commits = self._read_commits()
        self._current = {}
        if commits is None:
            return self._current
        latest = commits.groupBy("namespace", "table").agg(
            F.max_by(F.struct("version", "path", "schema", "bucket_column", "buckets", "shared"), "version").alias("v")
        )
        for r in latest.collect():
            v = r["v"]
            ref = TableRef(r["namespace"], r["table"], *v)
            self._current[(ref.namespace, ref.table)] = ref
        return self._current

    def _commit(self, refs: list[TableRef], note: str | None = None, register: bool = True) -> None:
        def text(value):
            return F.lit(value).cast("string")

        entries = [
            F.struct(
                text(r.namespace).alias("namespace"),
                text(r.table).alias("table"),
                text(r.version).alias("version"),
                text(r.path).alias("path"),
                F.current_timestamp().alias("committed_at"),
                text(note).alias("note"),
                text(r.schema).alias("schema"),
                text(r.bucket_column).alias("bucket_column"),
                F.lit(r.buckets).cast("int").alias("buckets"),
                text(r.shared).alias("shared"),
            )
            for r in refs
        ]
        # One small file per commit, built from literals (no rows shipped from Python); the
        # Spark job makes it visible only once complete.
        record = self.spark.range(1).select(F.inline(F.array(*entries)))
        record.write.mode("append").json(self.commit_log)
        for r in refs:
            self._current[(r.namespace, r.table)] = r
            if register:
                self._register(r)

    def history(self, namespace: str, table: str) -> DataFrame:
        """Committed versions of one table, oldest first, with their notes."""
        commits = self._read_commits()
        if commits is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return commits.where(
            (F.col("namespace") == namespace) & (F.col("table") == table)
        ).orderBy("version")

    # ------------------------------------------------------------ catalog

    def _create_namespace(self, namespace: str) -> None:
        location = posixpath.join(self.root, "_catalog", f"{namespace}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")

    def _register(self, ref: TableRef) -> None:
        name = f"{ref.namespace}.{ref.table}"
        self._create_namespace(ref.namespace)
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
        if ref.shared:
            # A catalog table has one folder, so a version in two is a view of both.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in (ref.path, ref.shared))
            self.spark.sql(f"CREATE VIEW {name} AS {parts}")
            return
        if ref.schema and not ref.buckets and self.spark.catalog.tableExists(name):
            stored = [(f.name, f.dataType) for f in T.StructType.fromJson(json.loads(ref.schema))]
            if stored == [(f.name, f.dataType) for f in self.spark.table(name).schema]:
                # Readers find the table at any time: one version before, the next one after.
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{ref.path}'")
                self.spark.catalog.refreshTable(name)
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if ref.schema and ref.buckets:
            self._create_bucketed(name, ref)
        elif ref.schema:
            schema = T.StructType.fromJson(json.loads(ref.schema))
            self.spark.catalog.createTable(name, path=ref.path, source="parquet", schema=schema)
        else:
            self.spark.catalog.createTable(name, path=ref.path, source="parquet")

    def _create_bucketed(self, name: str, ref: TableRef) -> None:
        """Only the catalog can tell Spark that files are bucketed."""
        columns = T.StructType.fromJson(json.loads(ref.schema)).toDDL()
        clustered = f"CLUSTERED BY ({ref.bucket_column}) SORTED BY ({ref.bucket_column}) INTO {ref.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{ref.path}'")

    def register_all(self) -> list[TableRef]:
        """Point the session catalog at the newest complete version of every table."""
        refs = list(self.refresh().values())
        for ref in refs:
            self._register(ref)
        return refs

    # ------------------------------------------------------------ reads and writes

    def current(self, namespace: str, table: str) -> TableRef | None:
        ref = self._current.get((namespace, table))
        if ref is None:
            ref = self.refresh().get((namespace, table))
        return ref

    def exists(self, namespace: str, table: str) -> bool:
        return self.current(namespace, table) is not None

    def read(self, namespace: str, table: str) -> DataFrame:
        """The newest committed version of a table."""
        ref = self.current(namespace, table)
        if ref is None:
            raise LookupError(f"no committed version of {namespace}.{table} under {self.root}")
        return self._read_ref(ref)

    def read_bucketed(self, namespace: str, table: str) -> DataFrame:
        """The newest committed version through its catalog entry, which knows its buckets."""
        self.register_current(namespace, table)
        return self.spark.table(f"{namespace}.{table}")

    def _read_ref(self, ref: TableRef) -> DataFrame:
        reader = self.spark.read
        if ref.schema:
            reader = reader.schema(T.StructType.fromJson(json.loads(ref.schema)))
        return reader.parquet(ref.path, *([ref.shared] if ref.shared else []))

    def stage(self, df: DataFrame, namespace: str, table: str) -> tuple[TableRef, DataFrame]:
        """Write df to a new, not yet committed version; return it and its stored rows.

        Readers keep seeing the previous version until `commit` is called, so several tables
        can be staged (later ones built from the stored rows of earlier ones) and switched
        together.
        """
        version = new_version()
        path = self.version_path(namespace, table, version)
        df.write.mode("errorifexists").parquet(path)
        ref = TableRef(namespace, table, version, path, df.schema.json())
        return ref, self._read_ref(ref)

    def stage_bucketed(
        self, df: DataFrame, namespace: str, table: str, column: str, buckets: int
    ) -> tuple[TableRef, DataFrame]:
        """As `stage`, with the rows in files by the hash of a column.

        Once the version is committed, joins and aggregations of its catalog table by that column
        need no shuffle.
        """
        version = new_version()
        path = self.version_path(namespace, table, version)
        ref = TableRef(namespace, table, version, path, df.schema.json(), column, buckets)
        written = f"{namespace}.{table}__{version.replace('-', '_')}"  # a catalog entry for the time of the write
        self._create_namespace(namespace)
        df.write.bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(written, format="parquet")
        self.spark.sql(f"DROP TABLE {written}")
        return ref, self._read_ref(ref)

    def stage_split(
        self,
        df: DataFrame,
        flag: str,
        targets: Mapping[bool, tuple[str, str, list[str]]],
    ) -> dict[bool, tuple[TableRef, DataFrame]]:
        """Write df once, split by a boolean column, as two not yet committed tables.

        `targets` maps each flag value to (namespace, table, columns). One job writes the
        rows partitioned by the flag; each table is the folder of one flag value, read with
        only its own columns. This replaces two passes (or caching the whole input) when one
        computation feeds two tables.
        """
        first_ns, first_table, _ = targets[True]
        version = new_version()
        root = self.version_path(first_ns, f"{first_table}__split", version)
        df.write.mode("errorifexists").partitionBy(flag).parquet(root)
        out = {}
        for value, (namespace, table, columns) in targets.items():
            path = posixpath.join(root, f"{flag}={str(value).lower()}")
            schema = df.select(*columns).schema
            try:
                self.spark.read.schema(schema).parquet(path)
            except AnalysisException:
                # No row had this flag value: store an empty table with the same columns.
                self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            ref = TableRef(namespace, table, version, path, schema.json())
            out[value] = (ref, self._read_ref(ref))
        return out

    def commit(self, refs: list[TableRef], note: str | None = None, register: bool = True) -> None:
        """Make staged versions current, all in one commit record.

        With register False the session catalog is not re-pointed; jobs that commit many
        versions in a row register the last one only (see `register_current`).
        """
        self._commit(refs, note, register)

    def register_current(self, namespace: str, table: str) -> None:
        """Point the catalog entry of one table at its current version."""
        ref = self.current(namespace, table)
        if ref is not None:
            self._register(ref)

    def write_tables(
        self,
        frames: Mapping[tuple[str, str], DataFrame],
        note: str | None = None,
        register: bool = True,
    ) -> dict[tuple[str, str], DataFrame]:
        """Write each frame to a new version, then commit all of them at once.

        Returns the written tables read back from storage, so later steps start from the
        stored rows instead of recomputing the lineage that produced them.
        """
        refs, stored = [], {}
        for (namespace, table), df in frames.items():
            ref, back = self.stage(df, namespace, table)
            refs.append(ref)
            stored[(namespace, table)] = back
        self._commit(refs, note, register)
        return stored

    def write_table(
        self, df: DataFrame, namespace: str, table: str, note: str | None = None, register: bool = True
    ) -> DataFrame:
        return self.write_tables({(namespace, table): df}, note, register)[(namespace, table)]
