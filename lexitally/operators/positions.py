"""Positions (1, 2, 3, ...) in a sort order, computed without funnelling a
whole ordering or a whole group through one task.

A plain ``row_number()`` window sends every row of a partition-by group (or
the whole table, with no partition-by) to a single task.  Both functions here
split the work into bounded pieces, number rows inside each piece, and add
the sizes of the pieces that come before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` over the whole
    table, with no gaps.  ``order`` must not tie.

    Rows are range-partitioned on ``order`` (the partition count is fixed, so
    adaptive execution keeps it) and sorted inside each partition.  Each row's
    index inside its partition comes from ``monotonically_increasing_id``;
    adding the sizes of all earlier partitions gives its place.  The table of
    partition sizes has exactly ``num_partitions`` rows, so broadcasting it is
    safe at any data size.

    The numbered rows are checkpointed (to ``spark.checkpoint.dir``) before
    they are counted: the range bounds come from sampling, and both the sizes
    and the rows must see the very same partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_rid"), _INDEX_BITS))
              .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
              .drop("_rid")
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(*columns, (F.col("_off") + F.col("_idx") + 1).alias(name)))


def positions_in_group(df: DataFrame, group: Sequence[str], order: str, name: str = "pos",
                       block_bits: int = 14) -> DataFrame:
    """Add ``name``: the 1-based place of each row inside its ``group`` when
    rows are sorted by the integer column ``order`` (unique within a group).

    Rows are cut into blocks of at most ``2 ** block_bits`` consecutive
    ``order`` values.  Rows are numbered inside each (group, block), and each
    block is offset by the row counts of the group's earlier blocks.  A group
    holding a third of all rows is thus spread over many tasks, and the
    per-block count table is orders of magnitude smaller than the input.
    """
    keys = [*group, "_blk"]
    blocked = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    local = blocked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    sizes = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, keys)
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_blk", "_local", "_off"))
