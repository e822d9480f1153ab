"""Nearest neighbours by cosine with a pruned graph for each shard of vectors.

Vectors are dealt into shards of about `shard_rows`. Each shard becomes a directed
graph: a greedy search from the middle of the shard proposes neighbours for a
vector, and robust pruning keeps near ones in different directions. It drops a
candidate that is closer, by a factor, to a neighbour already kept. A query runs a
beam search in every shard, all vectors it holds are scored again in double precision
on the original ones, and the shards' answers are merged. Where everything found ties
with the last answer, the search is repeated with a wider beam.

Scores that agree to `DIGITS` decimals are ties and go to the smaller vec_id.

Vectors in one direction, equal ones among them, enter the graph once, with the smallest
of their ids, as many as a query can need. Vectors that are missing, zero or hold a missing or non-finite
component take no part. Vectors of different lengths are never compared. A
vec_id with several vectors asks with the smallest and is found by the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.session import materialize

DIGITS = 12
#: Distances up to this one are rounding noise of equal directions.
NOISE = 1e-13


def gaps(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """1 - cosine of unit vectors, from their differences, which keeps close ones apart in single precision."""
    apart = vectors - others
    return np.einsum("...i,...i->...", apart, apart) / 2


def search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest vectors met by a walk from `start`, nearest first, for all queries together.

    Each step expands every query's nearest vector that is not expanded yet, until none is left.
    """
    rows = np.arange(len(queries))
    found = np.full((len(queries), beam), -1)
    distance = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    found[:, 0], distance[:, 0], done[:, 0] = start, gaps(queries, vectors[start]), False
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, start] = seen[:, -1] = True
    while len(rows):
        best = np.where(done[rows], np.inf, distance[rows]).argmin(1)
        rows, best = rows[~done[rows, best]], best[~done[rows, best]]
        if not len(rows):
            break
        done[rows, best] = True
        near = graph[found[rows, best]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        gap = np.where(fresh, gaps(vectors[near], queries[rows][:, None]), np.inf).astype(np.float32)
        every = np.concatenate([distance[rows], gap], 1)
        order = np.argsort(every, 1, kind="stable")[:, :beam]
        distance[rows] = np.take_along_axis(every, order, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], near], 1), order, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], 1), order, 1)
    return found, distance


def prune(point: int, others: np.ndarray, vectors: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Near and diverse neighbours for a vector.

    Others in its own direction would all be dropped for the first of them. Up to half of
    the places are theirs, taken in turn from the vector's own number on, so that they
    stay linked with each other.
    """
    others = np.unique(others[(others >= 0) & (others != point)])
    apart = vectors[others] - vectors[point]
    squares = np.einsum("ij,ij->i", apart, apart)
    same, twins = squares <= 2 * NOISE, others[:0]
    if same.any():
        twins = np.roll(others[same], -int(np.searchsorted(others[same], point)))[: degree // 2]
        others, apart, squares = others[~same], apart[~same], squares[~same]
    order = np.argsort(squares, kind="stable")
    others, apart, squares = others[order], apart[order], squares[order]
    between = squares[:, None] + squares - 2 * apart @ apart.T
    stays = relax * between > squares
    left, kept = np.ones(len(others), bool), []
    while len(kept) < degree - len(twins):
        nearest = int(left.argmax()) if len(left) else 0
        if not len(left) or not left[nearest]:
            break
        kept.append(nearest)
        left &= stays[nearest]
        left[nearest] = False
    return np.concatenate([twins, others[kept]])


def build(vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.3, step: int = 256, seed: int = 3) -> tuple[np.ndarray, int]:
    """Neighbour numbers of each vector, padded with -1, and where searches start."""
    count = len(vectors)
    start = int(np.argmax(vectors @ vectors.mean(0)))
    random = np.random.default_rng(seed)
    graph = np.full((count, degree), -1)
    first = min(degree // 2, count - 1)
    if first:
        graph[:, :first] = (np.arange(count)[:, None] + random.integers(1, count, (count, first))) % count
    order = random.permutation(count)
    for begin in range(0, count, step):
        points = order[begin : begin + step]
        met, _ = search(vectors[points], vectors, graph, start, beam)
        back: dict[int, list[int]] = {}
        for point, candidates in zip(points.tolist(), met, strict=True):
            kept = prune(point, np.concatenate([candidates, graph[point]]), vectors, degree, relax)
            graph[point] = -1
            graph[point, : len(kept)] = kept
            for other in kept.tolist():
                back.setdefault(other, []).append(point)
        for point, more in back.items():
            held = graph[point][graph[point] >= 0]
            both = np.union1d(held, more)
            kept = both if len(both) <= degree else prune(point, both, vectors, degree, relax)
            graph[point] = -1
            graph[point, : len(kept)] = kept
    return graph, start


def usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def direction(embedding: Column) -> Column:
    """The unit vector to eight decimals, as bytes: what differs only beyond them has a cosine of 1 in double precision."""
    @F.arrow_udf("binary")
    def rounded(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors:
            scaled = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            scaled /= np.abs(scaled).max()
            found.append((np.round(scaled / np.linalg.norm(scaled), 8) + 0.0).tobytes())
        return pa.array(found, pa.binary())

    return rounded(embedding)


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def build_index(rows: DataFrame, k: int, shard_rows: int = 4096) -> DataFrame:
    """One row per shard, with its vectors, their ids and the graph as bytes."""
    smallest = F.row_number().over(W.partitionBy("direction").orderBy("vec_id"))
    vectors = (rows.distinct().withColumn("direction", direction(F.col("embedding"))).withColumn("place", smallest).where(F.col("place") <= k + 1)
               .groupBy("direction").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min_by("embedding", "vec_id").alias("embedding")))
    vectors = vectors.drop("direction")
    vectors = materialize(vectors.withColumn("size", F.size("embedding")), "vectors")
    shards = 1 + vectors.count() // shard_rows

    def one(shard: pa.Table) -> pa.Table:
        held = matrix(shard["embedding"])
        graph, start = build(unit(held))
        return pa.table({"size": [held.shape[1]], "ids": [shard["ids"].to_pylist()], "vectors": [held.tobytes()],
                         "graph": [graph.astype(np.int32).tobytes()], "start": [start]})

    return materialize(vectors.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("size", "shard")
                       .applyInArrow(one, "size long, ids array<array<long>>, vectors binary, graph binary, start long"), "graphs")


def best_in_shard(asked: np.ndarray, held: np.ndarray, graph: np.ndarray, start: int, k: int, beam: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query by number: the vectors found that may be among its `k` nearest besides itself, and their scores."""
    units, lengths = unit(held), np.linalg.norm(held, axis=1)
    left = np.arange(len(asked))
    while len(left):
        again = []
        for begin in range(0, len(left), 256):
            some = left[begin : begin + 256]
            met, _ = search(unit(asked[some]), units, graph, start, beam)
            scores = np.einsum("qbi,qi->qb", held[met], asked[some]) / (lengths[met] * np.linalg.norm(asked[some], axis=1)[:, None])
            scores[met < 0] = -np.inf
            last = np.sort(np.round(scores, DIGITS), 1)[:, ::-1][:, min(k, beam - 1)]
            for number, near, score, least in zip(some.tolist(), met, scores, last, strict=True):
                enough = np.round(score, DIGITS) >= least
                if enough.all() and beam < len(held):
                    again.append(number)
                else:
                    yield number, near[enough & (near >= 0)], score[enough & (near >= 0)]
        left, beam = np.array(again, np.int64), 4 * beam


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, beam: int = 96, block: int = 50_000) -> DataFrame:
    """The `k` nearest other vectors of each query: `query_id`, `rank`, `vec_id` and `score`.

    The queries travel to the shards in blocks of about `block` vectors, and each
    block's answers are written before the next one starts.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    index = build_index(rows, k)
    queries = materialize(rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    blocks = 1 + queries.count() // block
    answers = None
    for number in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()

        def answer(batches: Iterator[pa.RecordBatch], asked: pa.Table = asked) -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(vector) for vector in asked["embedding"].to_pylist()])
            for batch in batches:
                for shard in batch.to_pylist():
                    mine = asked.take(np.flatnonzero(sizes == shard["size"]))
                    if not len(mine):
                        continue
                    held, ids = np.frombuffer(shard["vectors"]).reshape(-1, shard["size"]), shard["ids"]
                    graph = np.frombuffer(shard["graph"], np.int32).reshape(len(held), -1)
                    names, found = mine["vec_id"].to_pylist(), []
                    for number, near, scores in best_in_shard(matrix(mine["embedding"]), held, graph, shard["start"], k, beam):
                        query = names[number]
                        pairs = ((-round(score, DIGITS), other, score) for score, at in zip(scores.tolist(), near.tolist(), strict=True)
                                 for other in ids[at] if other != query)
                        found += [(query, other, score) for _, other, score in sorted(pairs)[:k]]
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                        zip(*found, strict=True) if found else ([], [], []), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

        part = materialize(index.repartition("size", "start", "graph").mapInArrow(answer, "query_id long, vec_id long, score double"), "answers")
        answers = part if answers is None else answers.union(part)
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id"))
    return (answers.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", place)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
