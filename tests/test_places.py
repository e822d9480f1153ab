"""Addresses and runs against a plain walk, warehouse sites against many restarts."""

import datetime
import itertools
import os
import random

import numpy as np
import pytest

from marketlens import jobs
from marketlens.operators.runs import number_runs
from marketlens.plans.prepared import Prepared, zip_locations
from marketlens.plans.quality import inside_country


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_runs_are_those_of_a_plain_walk(spark, ranges):
    """One person has most rows, and some runs are longer than a range."""
    pick = random.Random(ranges)
    start = datetime.datetime(2018, 1, 1)
    rows = [(pick.choice(["a", "a", "a", "b", None]), start + datetime.timedelta(hours=pick.randrange(300)), i, pick.choice([1, 1, 1, 2, None]))
            for i in range(400)]
    rows += [("c", start, 1000 + i, 5) for i in range(200)] + [("d", start, 2000, 5)]
    table = spark.createDataFrame(rows, "person string, at timestamp_ntz, id int, zip int")
    got = {row["id"]: row["run"] for row in number_runs(table, ["person"], ["at", "id"], ["zip"], ranges=ranges).collect()}
    ordered = sorted(rows, key=lambda row: (row[0] or "", row[1], row[2]))
    runs = itertools.groupby(ordered, key=lambda row: (row[0], row[3]))
    assert got == {row[2]: number for number, (_, members) in enumerate(runs, 1) for row in members}
    assert number_runs(table.limit(0), ["person"], ["at", "id"], ["zip"]).count() == 0


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_sites_are_close_to_the_best_of_many_restarts(spark, data_dir, snapshot):
    base = os.path.join(data_dir, snapshot)
    rows = jobs.warehouse_sites(spark, base).toPandas().set_index("zip_code_prefix")
    located = zip_locations(Prepared.read(spark, base).raw.geolocation.where(inside_country())).toPandas().set_index("zip_prefix")
    rows = rows.join(located)
    weight = rows["orders"].to_numpy(float)
    shrink = np.cos(np.radians(np.average(rows["lat"], weights=weight)))
    places = 111.32 * np.c_[rows["lng"] * shrink, rows["lat"]]
    sites = 111.32 * np.c_[rows["site_lng"] * shrink, rows["site_lat"]]
    assert np.allclose(np.hypot(*(places - sites).T), rows["distance_km"], atol=1e-6)
    for site, served in rows.groupby("site"):
        mean = np.average(places[rows["site"] == site], axis=0, weights=served["orders"])
        assert np.allclose(mean, sites[rows["site"] == site][0], atol=1e-6)
    centres = rows.groupby("site")[["site_lat", "site_lng"]].first()
    assert list(centres.index) == [1, 2, 3, 4, 5] and centres["site_lat"].is_monotonic_decreasing
    random_state, best = np.random.default_rng(1), np.inf
    for _ in range(100):
        tried = places[random_state.choice(len(places), 5, replace=False)]
        for _ in range(40):
            gaps = ((places[:, None] - tried) ** 2).sum(2)
            near = gaps.argmin(1)
            tried = np.array([np.average(places[near == k], axis=0, weights=weight[near == k]) if (near == k).any() else tried[k] for k in range(5)])
        best = min(best, (gaps.min(1) * weight).sum())
    assert (rows["distance_km"] ** 2 * weight).sum() <= 1.02 * best
