"""Global positions and running sums without a single-partition window.

Rows are laid out in ranges of the wanted order and written with the number of
their range. Counts and sums for each range, one small row apiece, say what lies
before it; the order inside the range does the rest. Tables of every size take
this one path, and nothing about the rows reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def add_positions(df: DataFrame, order: Sequence[Column], position: str, total: str,
                  value: str | None = None, running: str | None = None, value_total: str | None = None,
                  ranges: int | None = None) -> DataFrame:
    """Number the rows from 1 in ``order`` and add their count as ``total``.

    With ``value``, also add its running sum up to each row and its grand total,
    nulls counting as 0. ``order`` should end in an id: rows that tie in all of it
    share a range. ``ranges`` fixes the number of ranges, else Spark chooses it.
    """
    laid = df.repartitionByRange(*([ranges] if ranges else []), *order)
    if not value:
        return _add_row_numbers(laid.sortWithinPartitions(*order), df.columns, position, total)
    laid = materialize(laid.withColumn("_range", F.spark_partition_id()), "ranges")
    amount = F.coalesce(F.col(value), F.lit(0))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (laid.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount"))
               .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                       F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_amount_before"),
                       F.sum("_rows").over(everything).alias(total),
                       F.sum("_amount").over(everything).alias("_amount_total")))
    inside = Window.partitionBy("_range").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = [(F.row_number().over(inside) + F.col("_rows_before")).alias(position), F.col(total),
             (F.sum(amount).over(so_far) + F.col("_amount_before")).alias(running),
             F.col("_amount_total").alias(value_total)]
    return laid.join(offsets, "_range").select(*df.columns, *added)


def _add_row_numbers(laid: DataFrame, columns: Sequence[str], position: str, total: str) -> DataFrame:
    """Positions of rows that lie sorted in ranges. They are numbered as they are
    written, which spares shuffling them again for a window."""
    at = F.monotonically_increasing_id()  # the range in the upper bits, the row in the lower 33
    laid = materialize(laid.withColumn("_at", at), "ranges").withColumn("_range", F.shiftright("_at", 33))
    offsets = (laid.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)).alias("_rows_before"),
                       F.sum("_rows").over(Window.partitionBy()).alias(total)))
    row = F.col("_at").bitwiseAND(F.lit(2**33 - 1)) + 1
    return laid.join(F.broadcast(offsets), "_range").select(*columns, (row + F.col("_rows_before")).alias(position), F.col(total))


def add_next(df: DataFrame, order: Sequence[str], following: str = "next") -> DataFrame:
    """Add the ``order`` columns of the row that follows each row when all are sorted by them.

    The last row's is null. The result should be written before it is read more than once.
    """
    laid = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    row = F.struct(*order)
    starts = laid.groupBy("_range").agg(F.min(row).alias("_start"))  # ranges without rows have none
    ends = starts.select("_range", F.lead("_start").over(Window.orderBy("_range")).alias("_after"))
    inside = F.lead(row).over(Window.partitionBy("_range").orderBy(*order))
    return laid.withColumn(following, inside).join(F.broadcast(ends), "_range").select(
        *df.columns, F.coalesce(following, "_after").alias(following))


def running_rank(df: DataFrame, measure: str, id_col: str, rank_col: str = "rank",
                 running_col: str = "running", total_col: str = "total",
                 descending: bool = True, ranges: int | None = None) -> DataFrame:
    """Rank rows by ``measure`` (descending by default, nulls last), then ``id_col``
    ascending, 1 upwards without gaps, and add the running sum of ``measure``
    over rows ranked at or above each row plus the grand total."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return add_positions(df, [first, F.asc_nulls_first(id_col)], rank_col, "_n_rows", measure,
                         running_col, total_col, ranges).drop("_n_rows")
