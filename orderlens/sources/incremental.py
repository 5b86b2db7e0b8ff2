"""Incrementally updated Parquet tables for streams and merges.

Each batch is written to its own numbered folder and is committed once Spark writes the ``_SUCCESS`` marker. Batch
writes are therefore idempotent, and an interruption never leaves a table partially updated. No batch scans all
previous batches, so the per-batch cost does not grow with the age of the table.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from orderlens.sources.folders import Folder, join
from orderlens.sources.tables import create_small_df
from orderlens.sources.workspace import staging

REMOVED = "removed"
# Columns used internally by KeyedTable.
RESERVED_COLUMNS = ("batch", REMOVED)


class BatchFolders:
    """Reads and writes a table's batch partitions: ``batch=0``, ``batch=1``, and so on."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def is_complete(self, batch_id: int) -> bool:
        return Folder(self._spark, self._path).holds(f"batch={batch_id}/_SUCCESS")

    def last_complete(self) -> int | None:
        names = [
            name
            for name in Folder(self._spark, self._path).names()
            if name.startswith("batch=")
        ]
        batch_ids_desc = sorted(
            (int(name.removeprefix("batch=")) for name in names), reverse=True
        )
        return next(filter(self.is_complete, batch_ids_desc), None)

    def stored_schema(self, batch_id: int) -> StructType:
        return self._spark.read.parquet(join(self._path, f"batch={batch_id}")).schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.to(self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(join(self._path, f"batch={batch_id}"), mode="overwrite")

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = [join(self._path, f"batch={batch_id}") for batch_id in batch_ids]
        if not paths:
            return create_small_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )


class InsertOnlyTable:
    """An append-only table that deduplicates redelivered rows within and across batches. Keys must be non-null.

    Rows are partitioned as ``period=.../batch=...``, where ``period`` is a non-null date shared by all duplicates of
    a row. A batch scans only the periods it contains, so one late-arriving row adds one period to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        period: Column,
    ):
        self._spark = spark
        self._key = list(key)
        self._period = period
        self._rows = join(path, "rows")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commits = BatchFolders(spark, join(path, "commits"), "period date")

    def insert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the rows whose key is not in an earlier batch. All earlier batches must be complete."""
        with staging(self._spark, "insert") as stage:
            incoming_df = stage(
                df.to(self._schema).distinct().withColumn("period", self._period)
            )
            periods = [
                row.period for row in incoming_df.select("period").distinct().collect()
            ]
            new_df = incoming_df.join(
                self._read(periods).filter(col("batch") < batch_id),
                self._key,
                "left_anti",
            )
            writer = (
                new_df.hint("rebalance", "period")
                .withColumn("batch", lit(batch_id))
                .write
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._rows, "overwrite", ["period", "batch"]
            )
        self._commits.write(
            create_small_df(self._spark, zip(periods), self._commits.schema).coalesce(
                1
            ),
            batch_id,
        )
        return (
            self._read(periods).filter(col("batch") == batch_id).drop("period", "batch")
        )

    def read(self) -> DataFrame:
        return (
            self._read()
            .filter(col("batch") <= lit(self._commits.last_complete()))
            .drop("period", "batch")
        )

    def _read(self, periods: Iterable[date] | None = None) -> DataFrame:
        schema = StructType(
            [*self._schema, *self._commits.schema, StructField("batch", LongType())]
        )
        folder = Folder(self._spark, self._rows)
        names = (
            folder.names()
            if periods is None
            else filter(folder.holds, (f"period={period}" for period in periods))
        )
        paths = [join(self._rows, name) for name in names if name.startswith("period=")]
        if not paths:
            return create_small_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._rows)
            .parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key, stored as a full snapshot plus subsequent changes.

    Files are never deleted. Folders older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._snapshots = BatchFolders(spark, join(path, "snapshots"), schema)
        change_schema = StructType(
            [*self._snapshots.schema, StructField(REMOVED, BooleanType())]
        )
        self._changes = BatchFolders(spark, join(path, "changes"), change_schema)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int | None:
        return max(
            {self._snapshots.last_complete(), self._changes.last_complete()} - {None},
            default=None,
        )

    def stored_fields(self) -> list[StructField]:
        """Return the fields of the latest batch, or an empty list if there is none. Earlier batches may have fewer."""
        if (batch_id := self.last_batch()) is None:
            return []
        schema = (
            self._snapshots if self._snapshots.is_complete(batch_id) else self._changes
        ).stored_schema(batch_id)
        return [field for field in schema if field.name != REMOVED]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes with at most one row per key. A row with ``removed`` set to true deletes its key."""
        changes_df = changes_df.to(self._changes.schema)
        snapshot_ids, change_ids = self._parts(before=batch_id)
        if not snapshot_ids:
            self._snapshots.write(_drop_removed_rows(changes_df), batch_id)
            return
        self._changes.write(changes_df, batch_id)
        if len(change_ids) + 1 >= self._snapshot_every:
            self._snapshots.write(
                self._assemble(snapshot_ids, [*change_ids, batch_id]), batch_id
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        return self._assemble(*self._parts(before))

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        last_batch_id = self.last_batch() if before is None else before - 1
        change_ids = []
        for batch_id in reversed(
            range(0 if last_batch_id is None else last_batch_id + 1)
        ):
            if self._snapshots.is_complete(batch_id):
                return [batch_id], change_ids
            if self._changes.is_complete(batch_id):
                change_ids.append(batch_id)
        return [], change_ids

    def _assemble(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        snapshot_df = self._snapshots.read(snapshot_ids).drop("batch")
        if not change_ids:
            return snapshot_df
        latest_first_window = Window.partitionBy(*self._key).orderBy(desc("batch"))
        changes_df = self._changes.read(change_ids).withColumn(
            "batch", row_number().over(latest_first_window)
        )
        return self._apply(snapshot_df, changes_df.filter("batch = 1").drop("batch"))

    def _apply(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_conditions = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self._key
        ]
        return (
            snapshot_df.alias("old")
            .join(changes_df.alias("new"), join_conditions, "left_anti")
            .unionByName(_drop_removed_rows(changes_df))
        )


def _drop_removed_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED)
