"""Exact ranks and medians without a single-task global window.

``count_better`` gives every row the number of rows with a strictly better
value. It works on the histogram of distinct values: the histogram is
range-partitioned and checkpointed, each partition sums its own counts in
order, and partition totals become offsets. The offsets table has one row
per partition, so broadcasting it has a fixed bound.

``lower_median`` selects per group the lower middle value from a histogram of
(group, value) counts; the window per group spans distinct values only, which
the value domain bounds, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstar.session import checkpoint_root


def count_better(df: DataFrame, value_col: str, higher_is_better: bool,
                 out_col: str = "better", num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: how many rows of ``df`` have a strictly better value.

    Equal values get equal counts. Null values are ranked worst.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value_col).desc_nulls_last() if higher_is_better else F.col(value_col).asc_nulls_last()
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (hist.repartitionByRange(n, order).sortWithinPartitions(order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(value_col, "_pid", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_before"))
    sizes = ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_total").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    better = local.join(F.broadcast(offsets), "_pid").select(
        value_col, (F.col("_offset") + F.col("_before")).alias(out_col))
    return df.join(better, df[value_col].eqNullSafe(better[value_col]), "left").drop(better[value_col])


def lower_median(df: DataFrame, group_cols: Sequence[str], value: Column,
                 out_col: str = "median") -> DataFrame:
    """Per group, the lower middle of the sorted non-null values (position ceil(n/2))."""
    group_cols = list(group_cols)
    hist = df.select(*group_cols, value.alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_n"))
    g = Window.partitionBy(*group_cols)
    running = g.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(*group_cols, "_v", F.sum("_n").over(running).alias("_cum"),
                         F.sum("_n").over(g).alias("_total"))
    return ranked.where(F.col("_cum") >= F.ceil(F.col("_total") / 2)) \
        .groupBy(*group_cols).agg(F.min("_v").alias(out_col))
