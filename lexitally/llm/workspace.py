"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitally.session import new_work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Workspace:
    """Writes intermediate results as Parquet tables and reads them back.

    A lost executor then costs only the tasks that it was running, and Spark
    knows the true size of every table that it joins next.  Shuffle files are
    removed as soon as a table is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_work_dir(spark, job)

    def keep(self, rows: DataFrame, name: str, arrow_rows: int | None = None, **options: str) -> DataFrame:
        """Write ``rows`` as table ``name``; ``options`` go to the Parquet writer.  Python
        tasks get ``arrow_rows`` rows at once, which saves memory where rows are large."""
        settings = {CLEANUP: "true"} | ({ARROW_ROWS: str(arrow_rows)} if arrow_rows else {})
        before = {key: self.spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            self.spark.conf.set(key, value)
        try:
            rows.write.options(**options).parquet(self._path(name))
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)
        return self.spark.read.schema(rows.schema).parquet(self._path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(self._path(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``rows`` has no such column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_total(space: Workspace, rows: DataFrame, order: list[str], value: str,
                  within: list[str] | None = None, name: str = "ordered") -> DataFrame:
    """Add column ``before``: the sum of ``value`` over all rows that come
    earlier in ``order``, counted separately for each value of ``within``.

    ``within`` must lead ``order``.  No task holds more than one range of rows:
    rows are summed inside ranges, and each range adds the totals of the ranges
    before it.  Equal rows in ``order`` count one after the other.
    """
    group = F.struct(F.lit(0), *(within or []))
    placed = space.keep(rows.repartitionByRange(*order).withColumns(
        {"_range": F.spark_partition_id(), "_group": group}), name)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: str, part: list[str], by: list[str]) -> Column:
        return F.coalesce(F.sum(column).over(earlier.partitionBy(*part).orderBy(*by)), F.lit(0))

    ranges = (placed.groupBy("_range", "_group").agg(F.sum(value).alias("_sum"))
              .withColumn("_offset", sum_before("_sum", ["_group"], ["_range"])).drop("_sum"))
    return (placed.withColumn("before", sum_before(value, ["_range", "_group"], order))
            .join(ranges, ["_range", "_group"])
            .withColumn("before", F.col("before") + F.col("_offset"))
            .drop("_range", "_group", "_offset"))
