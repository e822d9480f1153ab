"""Exact ``ntile`` over a whole table without a single-partition window.

An unpartitioned ``ntile(n).over(Window.orderBy(...))`` moves every row into
one task. Here the tile follows from a row's global position (see
:mod:`marketlens.operators.ranking`) and the row count, with the sizes that
``ntile`` uses: tiles differ by at most one row, larger tiles first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ranking import add_positions


@dataclass(frozen=True)
class TileSpec:
    """One ordering to tile: a numeric measure, its direction, the output column."""

    output: str
    measure: str
    descending: bool = False


def tile_from_position(position: Column, n_rows: Column, n_tiles: int) -> Column:
    """The ``ntile`` of 1-based ``position`` among ``n_rows`` rows."""
    small, larger_tiles = F.floor(n_rows / n_tiles), n_rows % n_tiles
    in_larger = larger_tiles * (small + 1)
    return F.when(position <= in_larger, F.floor((position - 1) / (small + 1)) + 1).otherwise(
        F.floor((position - 1 - in_larger) / F.greatest(small, F.lit(1))) + larger_tiles + 1).cast("int")


def add_tiles(df: DataFrame, specs: list[TileSpec], id_col: str, n_tiles: int = 5,
              ranges: int | None = None) -> DataFrame:
    """Add one ``n_tiles``-quantile tile column per spec.

    Each ordering puts null measures first and breaks ties by ``id_col``
    ascending, nulls first.
    """
    for spec in specs:
        first = F.desc_nulls_first(spec.measure) if spec.descending else F.asc_nulls_first(spec.measure)
        placed = add_positions(df, [first, F.asc_nulls_first(id_col)], "_position", "_n_rows", ranges=ranges)
        tile = tile_from_position(F.col("_position"), F.col("_n_rows"), n_tiles)
        df = placed.withColumn(spec.output, tile).drop("_position", "_n_rows")
    return df
