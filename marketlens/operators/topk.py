"""Top-k rows per group, exact and safe for a group holding many rows.

A window partitioned by the group alone sorts each whole group in one task.
Here each group is first split by a hash of ``spread_by`` into ``fan_out``
slices; each slice keeps its own top k, and a second window ranks the at most
``fan_out × k`` survivors of each group.  The global top k of a group always
survives the first step, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: Sequence[str], rank_col: str = "rank", fan_out: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group under ``order`` (which must be a
    total order, e.g. ending in a unique key), with the rank in ``rank_col``."""
    slice_id = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(fan_out))
    first = (df.withColumn("_slice", slice_id)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_slice", "_r"))
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of the whole table under ``order`` with their rank.
    ``orderBy().limit()`` plans a per-partition top-k and a small merge."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
