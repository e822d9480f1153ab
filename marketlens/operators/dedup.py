"""One row per key, chosen by an ordering, as a partial aggregate.

``min(struct(order keys…, payload…))`` picks the first row of each key with
map-side combining, so a key holding a large share of all rows never has to
fit in one task, unlike a window with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_LAST = 2**62


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time, from calendar fields
    (no session time zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * 86_400_000_000 + minutes * 60_000_000 + micros


def latest_first(ts) -> Column:
    """Sort key putting later times first and null times last."""
    return F.coalesce(-epoch_micros(ts), F.lit(LATEST_LAST))


def highest_first(c) -> Column:
    """Sort key putting larger numbers first and nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(-c.cast("long"), F.lit(LATEST_LAST))


def lowest_first(c) -> Column:
    """Sort key (as a struct) putting smaller values first and nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def drop_copies(df: DataFrame) -> DataFrame:
    """One row for each group of rows that are exact copies of each other.

    For tables whose rows sharing a key are always copies, this equals one row
    per key, but plans as a hash aggregate over the whole row, combined
    map-side, instead of a sort-based ``first()`` per key.
    """
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the smallest under ``order`` (ascending sort
    keys), remaining ties broken by the other columns.  Column order is kept."""
    payload = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])
