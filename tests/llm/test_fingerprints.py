"""Fingerprints on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fingerprints as prints


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(words))


def near(one, other):
    return float(prints.likeness(*(prints.fingerprints([text.encode()]) for text in (one, other)))[0])


def test_equal_passages_share_their_phrases_wherever_they_stand():
    passage = prose(1, 400)
    assert near(passage, passage) == 1
    assert near("xyz " + passage, passage) > 0.95
    assert near(prose(2, 400) + passage, passage + prose(3, 400)) == pytest.approx(0.5, abs=0.15)
    assert near(prose(4, 400), passage) < 0.1


def names(text):
    found, symbols, first = [], np.frombuffer(text, np.uint8), np.array([0])
    for level in range(1, 4):
        symbols, first = prints.phrases(symbols, first, level)
        found.append(set(symbols.tolist()))
    return found


def test_a_shift_changes_only_phrases_at_the_edges():
    passage = prose(5, 2000).encode()
    for level, (own, shifted) in enumerate(zip(names(passage), names(b"0123456" + passage)), 1):
        assert len(own - shifted) <= 8 * level, level


def test_runs_and_tiny_texts():
    texts = ["", "a", "aa", "aaa", "a" * 500, "ab" * 300, "b", "é", "\n"]
    values = prints.fingerprints([text.encode() for text in texts])
    assert len({row.tobytes() for row in values}) == len(texts)
    assert prints.likeness(values, values).tolist() == [1.0] * len(texts)
    assert near("", "a") == 0


def test_long_texts_are_parsed_in_pieces(monkeypatch):
    text = prose(6, 3000)
    whole = prints.fingerprints([text.encode(), b"x"])
    monkeypatch.setattr(prints, "PIECE", 2000)
    parts = prints.fingerprints([text.encode(), b"x"])
    assert (whole[1] == parts[1]).all() and prints.likeness(whole, parts)[0] > 0.9


def test_columns(spark):
    rows = spark.createDataFrame([("a b c",), (None,), ("",)], "text string")
    made = rows.select("text", prints.fingerprint(F.col("text")).alias("own"))
    found = made.select(prints.alike(F.col("own"), F.col("own")), prints.alike(F.col("own"), F.lit(None).cast("string")), "own").collect()
    assert [row[0] for row in found] == [1, 1, 1] and [row[1] for row in found] == [None] * 3
    assert found[1]["own"] == found[2]["own"] != found[0]["own"]


@pytest.mark.parametrize("range_bytes,step", [(10**9, 500), (3000, 7)])
def test_documents_are_compared_with_their_edited_text_and_the_next(spark, range_bytes, step):
    rows = [(i * 3 - 20, prose(i, i)) for i in range(60)] + [(1000, None), (999, ""), (998, "é😀ü"), (5000, prose(9, 5000)), (-10**12, "x")]
    rows += [(7, "a repeated id"), (7, "a repeated id"), (None, "no id")]
    table = spark.createDataFrame([(i, text, 1, "y") for i, text in rows], "doc_id long, text string, range int, guest string")
    got = prints.stability(table, range_bytes, step).collect()
    order = sorted(((float("-inf") if i is None else i, text or "", i) for i, text in rows), key=lambda row: (-row[0], row[1]))
    want = []
    for (_, text, i), (_, after, _) in zip(order, order[1:] + order[:1]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), near(text, edited), near(text, after)))
    assert sorted(((r[0], r[1], r[2], r[5], r[6]) for r in got), key=repr) == sorted(want, key=repr)
    assert prints.stability(table.limit(0)).count() == 0
    assert prints.stability(table.limit(1)).count() == 1
