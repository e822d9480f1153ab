"""Web archives, main texts and vector search on small inputs made up for the tests."""

import glob
import hashlib
import os
import random
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.main_text import TreeModel, described, extract, main_text_model, training_pages
from marketlens.llm.neighbours import nearest
from marketlens.llm.warc import frames_of, parse, read_archives, record, sha1_base32, write_archives


def test_archives_give_back_what_was_written(spark):
    rows = [(5, "http://a/\r\nX: y", b"same"), (2, None, b"same"), (9, "http://b", None), (4, "u", b""), (7, "v", "é\r\n\r\n".encode() * 9000),
            (None, "w", b"same"), (None, "z", b"alone")]
    path = tempfile.mkdtemp(prefix="marketlens-warc-") + "/archives"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(3), path)
    found = read_archives(spark, path).collect()
    assert sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["payload_bytes"]) for r in found) == sorted([
        ("urn:page:2", "response", "", 4), ("urn:page:5", "revisit", "urn:page:2", 4), ("urn:page:", "revisit", "urn:page:2", 4),
        ("urn:page:4", "response", "", 0), ("urn:page:9", "revisit", "urn:page:4", 0), ("urn:page:7", "response", "", 54000),
        ("urn:page:", "response", "", 5)])
    assert all(r["problem"] is None for r in found)
    assert {bytes(r["payload"]) for r in found if r["payload"] is not None} == {b"same", b"", rows[4][2], b"alone"}


def test_damaged_records_are_named():
    good = record(1, "u", b"text", sha1_base32(hashlib.sha1(b"text").hexdigest()), None, "2020-01-01T00:00:00Z")
    assert "problem" not in parse(good)
    assert "digest" in parse(good.replace(b"\r\n\r\ntext", b"\r\n\r\ntexx"))["problem"]
    assert "length" in parse(good[:-5])["problem"]
    assert parse(b"nothing")["problem"]


def test_main_text_of_other_layouts():
    model = main_text_model()
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><div class="navbar"><a href=/>Home</a></div>
      <div class="entry-content"><h1>A  title</h1><p>First &amp; best,<br>with a <a href=x>link</a> and more words to read.
      <p>Second&nbsp;one, which is also long enough to be read.</div>
      <div class="comment-list"><p>I liked this very much, thank you.</p></div><footer>&copy; Somebody</footer></body></html>"""
    assert extract(page, model) == "A title\nFirst & best, with a link and more words to read.\nSecond one, which is also long enough to be read."
    assert [extract(page, model) for page in (None, "", "<script>x</script>", "<p></p>")] == ["", "", "", ""]
    wrong = total = 0
    for blocks in training_pages(3, seed=1234):
        beliefs, _ = model.beliefs(blocks, described(blocks))
        wrong += sum((belief >= 0.5) != block.main for block, belief in zip(blocks, beliefs, strict=True) if block.length)
        total += len(blocks)
    assert wrong < 0.03 * total


def test_pages_may_leave_out_the_end_of_the_head_and_the_body():
    model = main_text_model()
    assert extract("<html><head><title>T</title><article><p>text", model) == "text"
    assert extract("<head><title>T</title><meta charset=utf-8><style>p {}</style>\nOnly plain text, a few words of it.", model) == "Only plain text, a few words of it."


def test_lists_and_tables_belong_to_the_main_text():
    page = """<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav>
      <main><h1>How to bake bread</h1><p>Three steps are enough for this bread.</p><ol><li>Mix flour and water.</li><li>Wait for an hour.</li></ol>
      <ul><li>flour</li><li>water</li></ul></main><footer><ul><li><a href=/i>Imprint</a></li></ul></footer></body></html>"""
    assert extract(page, main_text_model()).split("\n") == [
        "How to bake bread", "Three steps are enough for this bread.", "Mix flour and water.", "Wait for an hour.", "flour", "water"]


@pytest.mark.parametrize("tags", ["<span>", "<div>", "<p><b>", "<li>", "<ul><li>", "<p><div><i>", "</p>", "<table><tr><td>"])
def test_unclosed_tags_take_little_time(tags):
    start = time.perf_counter()
    assert isinstance(extract("<body><p>" + tags * 100_000 + "text", TreeModel()), str)
    assert time.perf_counter() - start < 20


def test_reading_goes_on_after_a_damaged_frame(spark):
    path = tempfile.mkdtemp(prefix="marketlens-warc-") + "/archives"
    rows = [(i, "u", random.Random(i).randbytes(3000)) for i in range(20)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary").coalesce(1), path, samples=2)
    (archive,) = [name for name in glob.glob(f"{path}/part-*") if os.path.getsize(name)]
    with open(archive, "rb") as file:
        data = file.read()
    assert [isinstance(frame, bytes) for frame in frames_of(data)] == [True] * 20
    # damage made up for the test: changed bytes, a cut, stray bytes
    at = len(data) // 2
    for damaged, least in ((data[:at] + b"\xff" * 40 + data[at + 40:], 18), (data[:-1500], 19), (data[:at] + data[at + 4000:], 17), (data + b"abc", 20)):
        frames = list(frames_of(damaged))
        assert sum(isinstance(frame, bytes) for frame in frames) >= least and any(isinstance(frame, str) for frame in frames)
    folder = tempfile.mkdtemp(prefix="marketlens-warc-")
    with open(f"{folder}/one.warc.zst", "wb") as file:
        file.write(data[:-1500])
    found = read_archives(spark, folder).collect()
    assert len(found) == 20 and [r["problem"] for r in found if r["record_id"] is None] == ["the archive ends inside a frame"]


def test_a_length_that_is_no_number_is_named():
    good = record(1, "u", b"text", sha1_base32(hashlib.sha1(b"text").hexdigest()), None, "2020-01-01T00:00:00Z")
    damaged = good.replace(b"Content-Length: 4\r\n", b"Content-Length: 4, 4\r\n")
    stated = int(good.split(b"Content-Length: ")[1].split(b"\r")[0])
    damaged = damaged.replace(b"Content-Length: %d\r" % stated, b"Content-Length: %d\r" % (stated + 3))
    assert "not a number" in parse(damaged)["problem"]


def test_neighbours_of_odd_vectors_and_recall(spark):
    generator = np.random.default_rng(1)
    vectors = generator.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0].tolist()) for i in range(40)] + [(0, vectors[0].tolist()), (3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16),
                                                                  (3003, [1.0] * 15 + [None]), (3004, []), (4000, [1.0, 2.0]), (4001, [2.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found[0] == [2000, 2001, 2002, 2003, 2004] and found[4000] == [4001] and 3000 not in found
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = [len(set(found[q]) & set((np.argsort(-(units @ units[q]), kind="stable")[1:6]).tolist())) for q in range(50, 1500, 50)]
    assert np.mean(hits) / 5 > 0.9
    assert nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("noise", [1e-2, 1e-4])
def test_neighbours_in_tight_clusters(spark, noise):
    generator = np.random.default_rng(2)
    vectors = np.concatenate([np.repeat(generator.normal(size=(20, 16)), 40, 0) + noise * generator.normal(size=(800, 16)), generator.normal(size=(400, 16))])
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, shard string, rank int")
    found = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = [len(found[q] & set(np.argsort(-(units @ units[q]), kind="stable")[:6].tolist()) - {q}) for q in range(0, 1200, 20)]
    assert np.mean(hits) / 5 > 0.9


def test_multiples_of_a_vector_tie_and_the_smallest_ids_win(spark):
    generator = np.random.default_rng(3)
    one = generator.normal(size=16)
    rows = [(5000 + i, (one * (i + 1)).tolist()) for i in range(150)] + [(i, generator.normal(size=16).tolist()) for i in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id").isin(5000, 5100)).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [5001, 5002, 5003, 5004, 5005, 5000, 5001, 5002, 5003, 5004]
