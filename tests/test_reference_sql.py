"""Each report with a reference query in ``marketlens/plans/sql`` against that
query run by DuckDB over the same raw tables (sf0.01, and the small copy
with nulls, repeated rows and repeated keys)."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from marketlens import jobs
from marketlens.plans.oracles import all_sql
from marketlens.sources.raw import TABLE_NAMES

REFERENCE = all_sql()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key tolerant of float noise (floats rounded to 0.1), with the exact
    values breaking ties so that rows of a keyless table pair up in order."""
    rounded = tuple((0, "") if v is None else (1, round(v, 1)) if isinstance(v, float) else (1, str(v)) for v in row)
    exact = tuple((0, 0.0) if v is None else (1, v) if isinstance(v, float) else (1, 0.0) for v in row)
    return rounded, exact


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    con = duckdb.connect()
    base = os.path.join(data_dir, request.param)
    for name in (*TABLE_NAMES, "names", "refunds", "visits"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con, base


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_report_matches_reference_sql(spark, duck, name):
    con, base = duck
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(REFERENCE[name]).fetchall()), key=_key)
    df = getattr(jobs, name)(spark, base)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
