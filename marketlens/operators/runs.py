"""Runs of neighbouring rows that agree, in tables of any shape.

A window partitioned by key sorts all rows of a key in one task. Here rows are laid
out in ranges of key and order, so a key with a third of all rows spans many ranges.
Each range needs only the last row of the range before it to know whether its first
row goes on with a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], same: Sequence[str],
                run: str = "run", ranges: int | None = None) -> DataFrame:
    """Add the number of each row's run: successive rows of equal ``keys``, by ``order``, that are equal in ``same``.

    Numbers rise with key and order, from 1 and without gaps over the whole table.
    ``order`` should end in an id, so that no two rows of a key tie. Nulls come first
    and are equal to each other.
    """
    by = [F.asc_nulls_first(c) for c in (*keys, *order)]
    laid = materialize(df.repartitionByRange(*([ranges] if ranges else []), *by).withColumn("_range", F.spark_partition_id()), "runs")
    what, place = F.struct(*keys, *same), F.struct(*keys, *order)
    over_ranges = Window.orderBy("_range")  # one row per range
    ends = (laid.groupBy("_range").agg(F.max_by(what, place).alias("_last"))
            .select("_range", F.lag("_last").over(over_ranges).alias("_earlier")))
    inside = Window.partitionBy("_range").orderBy(*by)
    before = F.when(F.row_number().over(inside) == 1, F.col("_earlier")).otherwise(F.lag(what).over(inside))
    marked = (laid.join(ends, "_range").withColumn("_before", before)
              .withColumn("_new", F.when(what.eqNullSafe(F.col("_before")), 0).otherwise(1)))
    totals = marked.groupBy("_range").agg(F.sum("_new").alias("_runs"))
    offsets = totals.select("_range", F.coalesce(F.sum("_runs").over(over_ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    so_far = F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("_so_far", so_far).join(offsets, "_range").select(*df.columns, (F.col("_so_far") + F.col("_offset")).alias(run))
