"""Fill-in-the-middle examples against a plain version with regular expressions,
on small tables made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.infill import WaveletMatrix, fill_in_middle, restore

UNITS = {"words": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "lines": r"[^\n]*\n|[^\n]+"}


def plainly(key, text, unit, percent):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    one, other, third, fourth = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or third % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted([one % (len(units) + 1), other % (len(units) + 1)])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if fourth % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " ", "one", " one", "one ", "\n\n", "é", "é ü ñ 漢字 😀😀\t x", "a <P> mark", "ends in <M>", "a\x1cb \x0bc",
             "word " * 40_000, "x" * 100_000, "same", "same"]
    texts += [("ab é\n" * (i % 7) + " " * (i % 3) + "漢 " * (i % 5))[: i * 2] for i in range(80)]
    return [*enumerate(texts), (None, "a text without a key"), (5, "a key again"), (5, "a key again")]


@pytest.mark.parametrize("unit", ["words", "lines"])
@pytest.mark.parametrize("chunk_bytes", [50, 16_000_000])
def test_examples_are_those_of_a_plain_version(spark, rows, unit, chunk_bytes):
    table = spark.createDataFrame([(key, text, "x", 1) for key, text in rows], "doc_id long, text string, form string, infill int")
    made = fill_in_middle(table, percent=90, unit=unit, chunk_bytes=chunk_bytes)
    assert made.columns == table.columns
    got = made.select("doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars", "infill.text",
                      restore(F.col("infill.text"), F.col("infill.form"))).collect()
    want = [(key, *plainly(key, text, unit, 90), text or "") for key, text in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {row[1] for row in map(lambda r: (r[0], r[2]), got)} == {"plain", "spm", "psm"}


def test_an_empty_table_stays_empty(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ranks_are_counts():
    symbols = np.random.default_rng(1).integers(0, 6, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    places = np.arange(1001)
    for symbol in range(8):
        assert (matrix.rank(symbol, places) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()
