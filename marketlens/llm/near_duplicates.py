"""Groups of near-duplicate documents by the overlap of their word shingles.

1. Documents with the same text form one class.
2. Each class gets MinHash samples of its shingle set. Classes that agree on all
   samples of a band are candidates, and candidates are chained into groups: no
   pair of similar documents lies across two groups.
3. Inside a group, the samples of a document are folded into an odd sketch, a
   bitmap that keeps the parity of what falls on each bit. Few differing bits
   between two sketches mean a high similarity. Pairs that pass are confirmed on
   their full shingle sets, and pairs already joined through others are skipped.
4. Confirmed links are joined into components.

A group of any size is compared in blocks, each pair of blocks by one task, and
a task returns only the links that join something new. With 25 bands of 5
samples, a pair at similarity 0.85 shares no band with a probability of 4 in 10
million, and differs in more than `SKETCH_LIMIT` bits less than once in a billion.

A text with fewer words than a shingle is one shingle; one without words is
linked with nothing. Rows without a doc_id take part; the smallest known id of
their component names it. Repeated rows share their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected
from marketlens.llm.words import WordHashes, join_hashes, mix, spaced_words, window_hashes
from marketlens.session import materialize

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS, SKETCH_LIMIT = 512, 90
BLOCK = 2048
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles, in order."""
    words = hashes.of(spaced_words(text, lower=True))
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def samples(held: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of `SAMPLES` hash functions."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(held), 2048):
        lowest = np.minimum(lowest, (held[start : start + 2048, None] * _FACTORS).min(0))
    return lowest


def bands(lowest: np.ndarray) -> np.ndarray:
    """One hash for each band of samples; equal samples in different bands differ."""
    rows = (lowest ^ _SEEDS).reshape(BANDS, ROWS)
    total = rows[:, 0]
    for column in range(1, ROWS):
        total = join_hashes(total, rows[:, column])
    return total.view(np.int64)


def odd_sketch(lowest: np.ndarray) -> np.ndarray:
    bits = (mix(lowest ^ _SEEDS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.uint64)


def new_links(held: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as join all that are connected.

    With two different blocks, only pairs across them are compared.
    """
    sketches = np.array([odd_sketch(samples(one)) for one in held])
    sizes = np.array([len(one) for one in held])
    known, numbers = np.unique(np.concatenate(held), return_inverse=True)
    held = np.split(numbers, np.cumsum(sizes)[:-1])
    group, present, links = np.arange(len(held)), np.zeros(len(known), bool), []
    across = blocks.min() != blocks.max()
    for one in range(len(held) - 1):
        open_ = group[one + 1 :] != group[one]
        if across:
            open_ &= blocks[one + 1 :] != blocks[one]
        others = np.flatnonzero(open_) + one + 1
        others = others[100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])]
        others = others[np.bitwise_count(sketches[others] ^ sketches[one]).sum(1) <= SKETCH_LIMIT]
        if not len(others):
            continue
        present[held[one]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat(present[np.concatenate([held[other] for other in others])].astype(np.int64), starts)
        present[held[one]] = False
        similar = others[100 * shared >= percent * (sizes[others] + sizes[one] - shared)]
        joined, first = np.unique(group[similar], return_index=True)
        links += [(one, int(other)) for other in similar[first]]
        group[np.isin(group, joined)] = group[one]
    return links


def text_class() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`, the smallest doc_id of its component.

    `class` tells texts apart and `component` components, also where ids are missing or repeat.
    """
    @F.arrow_udf("struct<n_shingles:long,bands:array<long>>")
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            sizes, found = [], []
            for text in batch:
                held = shingles(text.as_py(), width, hashes)
                sizes.append(len(held))
                found.append(bands(samples(held)) if len(held) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *found]))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists], ["n_shingles", "bands"])

    text = F.col("text").cast("binary")
    marked = materialize(documents.select("doc_id", text_class().alias("class"), marks(text).alias("marks"))
                         .select("doc_id", "class", "marks.*"), "shingle_marks")
    classes = (marked.where("n_shingles > 0").groupBy("class")
               .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("last")).where("b <> last")
    candidates = connected(banded.join(shared.drop("last"), "band").select(F.col("class").alias("a"), "b"))

    groups = candidates.union(candidates.select("b", "b").distinct()).toDF("class", "group")
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = materialize(groups.join(sizes, "group").join(classes.select("class", "doc_id"), "class"), "candidates")
    shards = 1 + (placed.agg(F.sum("blocks")).first()[0] or 0) // BLOCK
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    pairs = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (documents.select(F.col("doc_id").alias("text_id"), text_class().alias("text_class"), text.alias("text"))
               .join(placed.hint("shuffle_hash"), (F.col("text_class") == F.col("class")) & F.col("text_id").eqNullSafe(F.col("doc_id")))
               .select("class", "group", own.alias("own"), pairs.alias("other"), "text")
               .withColumn("pair", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
               .select("class", "pair", "own", "text", F.pmod("pair", F.lit(shards)).alias("shard")))

    def confirm(shard: pa.Table) -> pa.Table:
        hashes, links = WordHashes(), []
        shard = shard.sort_by([("pair", "ascending"), ("class", "ascending")])
        pair, keys = shard["pair"].to_numpy(), shard["class"].to_pylist()
        starts = np.concatenate([[0], np.flatnonzero(pair[1:] != pair[:-1]) + 1, [len(pair)]])
        own = shard["own"].to_numpy()
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            rows = [row for row in range(start, end) if row == start or keys[row] != keys[row - 1]]
            held = [shingles(shard["text"][row].as_py(), width, hashes) for row in rows]
            links += [(keys[rows[a]], keys[rows[b]]) for a, b in new_links(held, own[rows], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    found = connected(members.groupBy("shard").applyInArrow(confirm, "a binary, b binary"))
    roots = found.union(found.select("b", "b").distinct()).toDF("class", "root").join(classes.select("class", "doc_id"), "class")
    # Written first, names come to the join by a shuffle of their own, and Spark can split a text with very many copies.
    lowest = materialize(roots.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component_ids")
    linked = roots.join(lowest, "root").select("class", "root", "component_id")
    names = materialize(classes.select("class", "doc_id").join(linked, "class", "left").select(
        "class", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("root", "class").alias("component")), "class_names")
    return (marked.drop("bands").join(names, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    "class", F.coalesce("component", "class").alias("component")))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component, the row with the smallest known doc_id stays.

    Of rows that repeat both id and text, one stays. Documents without words are
    duplicates of nothing else. Only the ids of rows to drop are joined to the texts.
    """
    found = materialize(near_duplicates(documents, width, percent), "near_duplicates")
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "class")
    first = materialize(found.where("n_shingles > 0").groupBy("component").agg(F.min(rank).alias("first"), F.count("*").alias("rows"))
                        .where("rows > 1").drop("rows"), "first_rows")
    late = found.where("n_shingles > 0").join(first, "component").where(rank != F.col("first"))
    twice = found.groupBy("doc_id", "class").count().where("count > 1")
    late, twice = (rows.select(F.col("doc_id").alias("other_id"), F.col("class").alias("other_class")).distinct()
                   for rows in (late, twice))
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (text_class() == F.col("other_class"))
    left = documents.join(late, same, "left_anti")
    return left.join(twice, same, "left_anti").unionByName(
        left.join(twice, same, "left_semi").dropDuplicates(["doc_id", "text"]))
