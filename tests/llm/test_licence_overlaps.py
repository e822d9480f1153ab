"""Overlapping licence detections against a comparison of all pairs, on detections made up for the test."""

import random

from pyspark.sql import functions as F

from marketlens.llm.licenses import by_place, find_licenses, strongest_kept

DETECTIONS = "id int, found array<struct<start:int,end:int,priority:int,label:string>>"


def _kept(found):
    def gives_way(one, other):
        longer = other[1] - other[0] > one[1] - one[0]
        return other[0] <= one[0] and other[1] >= one[1] and (other[2] < one[2] or (other[2] == one[2] and longer))
    return sorted(one for one in found if not any(gives_way(one, other) for other in found))


def test_overlaps_as_in_a_comparison_of_all_pairs(spark):
    pick = random.Random(4)
    rows = []
    for i in range(150):
        starts = [pick.randrange(40) for _ in range(pick.choice([0, 1, 6, 30, 256, 600]))]
        rows.append((i, [(s, s + pick.randrange(1, 12), pick.randrange(1, 5), pick.choice("ab")) for s in starts]))
    got = spark.createDataFrame(rows, DETECTIONS).select("id", strongest_kept(by_place(F.col("found"))).alias("kept")).collect()
    assert {r.id: sorted(map(tuple, r.kept)) for r in got} == {i: _kept(found) for i, found in rows}


def test_many_statements_in_one_text_and_no_rows(spark):
    rows = spark.createDataFrame([("under the MIT License. " * 20_000,)], "text string")
    found = find_licenses(rows).select("licenses.*").first()
    assert (found.n_base, found.last_word, found.labels, len(found.detections)) == (20_000, 79_998, ["mit"], 20_000)
    assert find_licenses(rows.limit(0)).collect() == []
