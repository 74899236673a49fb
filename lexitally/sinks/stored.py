"""Stored tables that jobs maintain across runs: Parquet folders whose
partitions are replaced one at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stored table, or an empty table of ``schema`` if it does not
    exist yet (the first run of a job).  The last column is the partition."""
    try:
        rows = spark.read.schema(schema).parquet(path)
        return rows.dropna("all", subset=rows.columns[:-1])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str],
                       spread_by: Sequence[str] = (), touched: DataFrame | None = None) -> None:
    """Write ``rows`` into the table at ``path``, replacing exactly the
    partitions that ``rows`` or ``touched`` hold and leaving every other
    partition as it is.  Rerunning the same write gives the same table.

    ``touched`` lists partitions (in the partition columns) that may have no
    rows left.  Each gets a row of NULLs, which ``read_stored`` drops, so that
    the write replaces them too.

    Rows are range-partitioned on the partition columns and then on
    ``spread_by``: small partitions share a writer task, and a partition
    holding a large share of the rows is split over several tasks instead of
    being written by one.  ``rows`` may read the table it replaces: new files
    go to a staging folder and the partitions are swapped in at commit.
    """
    if touched is not None:
        rows = rows.unionByName(touched, allowMissingColumns=True)
    (rows.repartitionByRange(*partition_by, *spread_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back.

    This cuts the lineage like a checkpoint, but the result is a file scan
    with real size statistics, so Spark can still decide by measured size
    whether to broadcast it in later joins.
    """
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
