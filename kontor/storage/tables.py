"""Versioned Parquet tables without a table-format library.

Parquet tables cannot delete or merge rows in place, and overwriting a table
that the same plan reads fails.  A table here is a folder of versions
``<root>/<name>/v=<n>-<write id>``; the version log ``<root>/_versions`` is an
append-only Parquet table with one row per committed version.  Every write goes
to a folder of its own that did not exist before, so nothing is ever
overwritten or deleted; a write that never got its log row is simply ignored.  Publishing a
new state writes the version folder first and appends its log row only after
that write has committed, so readers see either the old or the new state,
never a partial one, and a job stopped midway leaves the last committed state
in place.

Append-only tables (loaded facts) add files to their current version; each
Spark write job commits its files at once, so a stopped append leaves no
partial batch visible either.

State tables that change in place (current orders) are kept per partition: a
run rewrites only the partitions its batch touches, into a folder of its own
(``<root>/<name>/w=<write id>/``), and then appends one row per rewritten
partition to the partition log ``<root>/_partitions``.  Readers take, for each
partition, the newest committed write.  Untouched partitions are never copied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import new_work_dir

PARTITION_LOG_SCHEMA = T.StructType([
    T.StructField("name_table", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("write_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])

VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("name_table", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("write_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _write_id() -> str:
    return uuid.uuid4().hex[:16]


# Stands in the partition log for a version that replaced all partitions.
WHOLE = "*"


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store has read or committed; a run's store is its only writer,
        # so the log is read once per table instead of before every step.
        self._versions: dict[str, tuple[int, str] | None] = {}
        self._partition_seq: int | None = None
        # Newest committed folder of each partition, per table, kept for the same reason.
        self._partitions: dict[str, dict[str, str]] = {}
        self._no_partition_log = False

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """A new, empty store under the shared folder for one run of a job."""
        return cls(spark, new_work_dir(spark, purpose))

    # ------------------------------------------------------------ versions
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_LOG_SCHEMA).parquet(f"{self.root}/_versions")
        except AnalysisException:
            return None

    def _current(self, name: str) -> tuple[int, str] | None:
        if name in self._versions:
            return self._versions[name]
        log = self._log()
        if log is None:
            self._versions[name] = None
            return None
        row = (log.filter(F.col("name_table") == name)
               .agg(F.max_by(F.struct("version", "write_id"), "version").alias("v")).first())
        cur = None if row is None or row["v"] is None else (int(row["v"]["version"]),
                                                            row["v"]["write_id"])
        self._versions[name] = cur
        return cur

    def version(self, name: str) -> int | None:
        cur = self._current(name)
        return None if cur is None else cur[0]

    def path(self, name: str, version: int, write_id: str) -> str:
        return f"{self.root}/{name}/v={version:08d}-{write_id}"

    def current_path(self, name: str) -> str | None:
        cur = self._current(name)
        return None if cur is None else self.path(name, *cur)

    def _commit(self, name: str, version: int, write_id: str) -> None:
        row = [(name, version, write_id, dt.datetime.now(dt.timezone.utc))]
        (self.spark.createDataFrame(row, VERSION_LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_versions"))
        self._versions[name] = (version, write_id)

    # ------------------------------------------------- partitioned state
    def _partition_log(self) -> DataFrame | None:
        if self._no_partition_log:
            return None
        try:
            return self.spark.read.schema(PARTITION_LOG_SCHEMA).parquet(f"{self.root}/_partitions")
        except AnalysisException:
            # This store is the log's only writer, so its absence can be remembered.
            self._no_partition_log = True
            return None

    def partition_paths(self, name: str, parts: list[str] | None = None) -> dict[str, str]:
        """Newest committed folder of each partition (optionally only of ``parts``).

        The log holds one row per partition rewrite: its size is bounded by the
        number of partitions times the number of runs, and the result by the
        number of partitions, so it is read on the driver.
        """
        if name not in self._partitions:
            self._partitions[name] = self._logged_partitions(name)
        known = self._partitions[name]
        return dict(known) if parts is None else {p: known[p] for p in parts if p in known}

    def _logged_partitions(self, name: str) -> dict[str, str]:
        log = self._partition_log()
        if log is None:
            return {}
        log = log.filter(F.col("name_table") == name)
        # Partitions committed before the table was last published as a whole are gone.
        whole = log.filter(F.col("part") == WHOLE).agg(F.max("seq")).first()[0]
        log = log.filter((F.col("part") != WHOLE) & (F.col("seq") > (whole or 0)))
        newest = log.groupBy("part").agg(F.max_by("write_id", "seq").alias("w")).collect()
        return {r["part"]: self._partition_path(name, r["w"], r["part"]) for r in newest}

    def _partition_path(self, name: str, write_id: str, part: str) -> str:
        return f"{self.root}/{name}/w={write_id}/_part={part}"

    def read_partitions(self, name: str, schema: T.StructType,
                        parts: list[str] | None = None) -> DataFrame:
        paths = list(self.partition_paths(name, parts).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish_partitions(self, name: str, df: DataFrame, part_col: str,
                           parts: list[str] | None = None) -> list[str]:
        """Write ``df`` as the new content of every partition value it holds.

        ``parts`` may name the partition values ``df`` holds when the caller knows
        them, which saves a pass over ``df``.
        """
        wid = _write_id()
        out = df.withColumn("_part", F.col(part_col).cast("string"))
        out.write.partitionBy("_part").parquet(f"{self.root}/{name}/w={wid}")
        if parts is None:
            parts = [r[0] for r in out.select("_part").distinct().collect()]
        parts = sorted(parts)
        self._log_partitions(name, parts, wid)
        return parts

    def _log_partitions(self, name: str, parts: list[str], wid: str) -> None:
        if self._partition_seq is None:
            log = self._partition_log()
            self._partition_seq = 0 if log is None else (log.agg(F.max("seq")).first()[0] or 0)
        self._partition_seq += 1
        rows = [(name, p, wid, self._partition_seq) for p in parts]
        if rows:
            (self.spark.createDataFrame(rows, PARTITION_LOG_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_partitions"))
            self._no_partition_log = False
            # A version that replaced all partitions leaves none.
            known = {} if parts == [WHOLE] else self.partition_paths(name)
            self._partitions[name] = known | {p: self._partition_path(name, wid, p)
                                              for p in parts if p != WHOLE}

    # ------------------------------------------------------------- reading
    def exists(self, name: str) -> bool:
        return self.version(name) is not None or bool(self.partition_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        v = self.version(name)
        # Partitions committed since the last whole version hold the table's later rows.
        paths = list(self.partition_paths(name).values())
        if paths:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            later = reader.parquet(*paths)
            if v is None:
                return later
            before = self.spark.read.schema(later.schema).parquet(self.current_path(name))
            return before.unionByName(later)
        if v is None:
            if schema is None:
                raise KeyError(f"table {name} has no committed version in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current_path(name))

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(name, schema)

    # ------------------------------------------------------------- writing
    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table when missing; True when it was created."""
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True

    def truncate(self, name: str) -> int:
        """Remove every row: publish an empty version with the same schema."""
        current = self.read(name)
        return self.publish(name, self.spark.createDataFrame([], current.schema))

    def publish(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the table's next version and make it current."""
        v = (self.version(name) or 0) + 1
        wid = _write_id()
        df.write.mode("errorifexists").parquet(self.path(name, v, wid))
        self._commit(name, v, wid)
        if self.partition_paths(name):
            self._log_partitions(name, [WHOLE], wid)
        return v

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add rows to the current version (creating version 1 when missing)."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.version(name) is None:
            wid = _write_id()
            writer.parquet(self.path(name, 1, wid))
            self._commit(name, 1, wid)
        else:
            writer.parquet(self.current_path(name))
