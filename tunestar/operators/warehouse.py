"""Warehouse tables in a Spark catalog database: drop, create, append, read.

An append conforms rows to the table spec (columns by name, cast to the declared
types), adds the identity column, guards required columns and applies the
table's layout before one write job:

* a distribution key becomes Parquet bucketing (``CLUSTERED BY``); rows are
  rebalanced on the key into one partition per bucket, and adaptive
  execution splits a bucket that is too large (one key holding a large share
  of the rows) over several tasks, each writing its own file of that bucket.
  Later joins and aggregations on the key need no exchange;
* a sort key becomes ``SORTED BY`` in bucketed tables, and otherwise a range
  partitioning plus a sort within partitions, so Parquet min/max statistics
  skip files and row groups.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.constraints import ConstraintError, enforce_not_null, is_constraint_failure
from tunestar.operators.keys import next_key, with_surrogate_key
from tunestar.session import new_run_dir
from tunestar.specs import TableSpec

# Rows that a task sorts at most, where their number is known: a few hundred MB.
ROWS_PER_TASK = 1_000_000


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """The tables of one warehouse database.

    ``buckets`` is the bucket count of distributed tables; it is fixed when a
    table is created and should be sized so one bucket file is a few hundred MB.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def create(cls, spark: SparkSession, database: str, location: str | None = None,
               buckets: int | None = None) -> "Warehouse":
        """Open ``database``, creating it (at ``location`` if given) when absent."""
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{loc}")
        return cls(spark, database, buckets)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, buckets: int | None = None) -> "Warehouse":
        """A new, empty database in its own folder under the checkpoint root."""
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        name = f"{safe}_{uuid.uuid4().hex[:10]}"
        return cls.create(spark, name, new_run_dir(spark, safe), buckets)

    # -- catalog ---------------------------------------------------------------------
    def qualified(self, spec: TableSpec | str) -> str:
        name = spec if isinstance(spec, str) else spec.name
        return f"{_quote(self.database)}.{_quote(name)}"

    def drop(self, spec: TableSpec) -> None:
        """Remove the table and its rows; nothing happens if it is absent."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")

    def create_table(self, spec: TableSpec) -> None:
        """Create the empty typed table; an existing table is left alone."""
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spec.schema.fields)
        layout = ""
        if spec.distribute_by:
            layout = f" CLUSTERED BY ({_quote(spec.distribute_by)})"
            if spec.sort_by:
                layout += f" SORTED BY ({_quote(spec.sort_by)})"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({cols}) USING parquet{layout}")

    def reset(self, specs) -> None:
        """Drop all the given tables, then create them empty."""
        for spec in specs:
            self.drop(spec)
        for spec in specs:
            self.create_table(spec)

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{spec.name}")

    def table(self, spec: TableSpec | str) -> DataFrame:
        return self.spark.table(self.qualified(spec))

    def count(self, spec: TableSpec) -> int:
        return self.table(spec).count() if self.exists(spec) else 0

    # -- writes ----------------------------------------------------------------------
    def conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Columns of the spec by name, in table order, cast to the declared types.

        Missing columns are NULL. Casts are ANSI casts, so a value that does not
        fit fails the write instead of turning into NULL.
        """
        have = set(df.columns)
        cols = []
        for f in spec.schema.fields:
            if f.name == spec.identity:
                continue
            src = F.col(f.name) if f.name in have else F.lit(None)
            cols.append(src.cast(f.dataType).alias(f.name))
        return df.select(cols)

    def distributed(self, rows: DataFrame, spec: TableSpec, count: int | None = None) -> DataFrame:
        """The rows placed by bucket, and where their ``count`` is known, in enough tasks to sort them in memory.

        Adaptive execution sizes tasks by shuffled bytes, and rows that are much
        alike take few. With a multiple of the buckets, a task still has one bucket.
        """
        if count is None or count <= ROWS_PER_TASK:
            return rows.hint("rebalance", self.buckets, spec.distribute_by)
        return rows.repartition(self.buckets * math.ceil(count / (self.buckets * ROWS_PER_TASK)), spec.distribute_by)

    def prepare(self, df: DataFrame, spec: TableSpec, count: int | None = None) -> DataFrame:
        """The exact rows an append would write: conformed, laid out, with ids and
        required-column guards."""
        rows = self.conform(df, spec)
        if spec.distribute_by:
            rows = self.distributed(rows, spec, count)
        elif spec.sort_by:
            rows = rows.repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
        if spec.identity:
            start = next_key(self.table(spec), spec.identity) if self.exists(spec) else 0
            rows = with_surrogate_key(rows, spec.identity, start)
        rows = rows.select(spec.columns)
        return enforce_not_null(rows, spec.required, spec.name)

    def append(self, df: DataFrame, spec: TableSpec, count: int | None = None) -> None:
        """Append all rows of ``df``, ``count`` if known, in one job, or none of them.

        Raises ``ConstraintError`` when a required column holds NULL; the table
        is then unchanged.
        """
        self.create_table(spec)
        rows = self.prepare(df, spec, count)
        try:
            rows.write.insertInto(self.qualified(spec))
        except Exception as exc:  # a failed job publishes no files
            if is_constraint_failure(exc):
                raise ConstraintError(f"append to {spec.name} rejected: {_first_line(exc)}") from None
            raise

    def overwrite(self, df: DataFrame, spec: TableSpec) -> None:
        """Replace the table's rows with ``df`` (same checks and layout)."""
        self.create_table(spec)
        rows = self.prepare(df, spec)
        try:
            rows.write.insertInto(self.qualified(spec), overwrite=True)
        except Exception as exc:
            if is_constraint_failure(exc):
                raise ConstraintError(f"overwrite of {spec.name} rejected: {_first_line(exc)}") from None
            raise


def _first_line(exc: BaseException) -> str:
    text = str(exc)
    for line in text.splitlines():
        if "required column is null" in line:
            return line.strip()
    return text.splitlines()[0] if text else type(exc).__name__
