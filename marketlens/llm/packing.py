"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents of equal length are interchangeable, so the packing problem is fully
described by the number of pieces of each length: one small count per length,
whatever the number of documents. The plan is computed on those counts and then
applied to the pieces by joining each one's place among its equals.

The plan first applies Martello and Toth's reduction. A set of pieces dominates
when some best packing holds it as one whole sequence, so it can be fixed at
once. What is left is packed best fit, longest first.

A missing text is an empty document: just the end token. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
END_OF_TEXT = "<|endoftext|>"
PIECES = "array<struct<piece:int,start:long,length:int,ids_crc32:long>>"


@lru_cache
def load_encoding(ranks_file: str, pattern: str = PATTERN):
    """Encoder for a vocabulary file of base64 tokens and ids; the end-of-text
    string counts as its own token, with the first id after them."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The tokens of a text of any shape.

    The split pattern cannot match very long runs of white space, so these are encoded
    apart. As in the pattern, a run's last character belongs to what follows.
    """
    encoding, parts, begin = load_encoding(ranks_file), [], 0
    for run in LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[begin : run.start()], allowed_special="all"),
                  load_encoding(ranks_file, r"(?s:.+)").encode_to_numpy(text[run.start() : end])]
        begin = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[begin:], allowed_special="all")])


def cut(ids: np.ndarray, capacity: int) -> list[dict]:
    """Pieces of a document: full ones, with what is over in the first."""
    first = (len(ids) - 1) % capacity + 1
    starts = [0, *range(first, len(ids), capacity)]
    ends = [*starts[1:], len(ids)]
    return [{"piece": piece, "start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[start:end].tobytes())}
            for piece, (start, end) in enumerate(zip(starts, ends, strict=True))]


def pieces_of(documents: DataFrame, ranks_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise every text, add the end token and cut what is longer than a sequence."""
    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                                   ("ids_crc32", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch:
                ids = token_ids(text.as_py() or "", ranks_file)
                rows.append(cut(np.append(ids, end_id).astype("<u4"), capacity))
            yield pa.array(rows, kind)

    return documents.select("doc_id", F.inline(pieces(F.col("text"))))


@dataclass
class Plan:
    """Runs of equal sequences. Run r puts pieces `first[r]` to `first[r] + times - 1`
    of a length into as many sequences from `sequence[r]` on, at place `offset[r]`."""

    capacity: int
    used: dict[int, int] = field(default_factory=dict)
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def add(self, lengths: list[int], times: int) -> None:
        """Fill `times` sequences with one piece of each of `lengths`."""
        offset = 0
        for length in lengths:
            first = self.used.get(length, 0)
            self.runs.append((length, first, self.sequences, offset))
            self.used[length] = first + times
            offset += length
        self.sequences += times


def reduce_dominated(counts: np.ndarray, plan: Plan) -> None:
    """Fix sequences that some best packing holds, taking their pieces from `counts`.

    For the longest pieces first: if nothing fits beside a piece, it fills a
    sequence alone. The longest piece that fits beside it is its best partner if
    the two fill the sequence exactly, or if no two other pieces would fit there.
    """
    capacity = plan.capacity
    for length in range(capacity, 0, -1):
        while counts[length]:
            here = counts[length]
            counts[length] -= 1
            present = np.flatnonzero(counts)
            counts[length] += 1
            room = capacity - length
            if not len(present) or present[0] > room:
                plan.add([length], int(here))
                counts[length] = 0
                continue
            smallest = present[0]
            second = smallest if counts[smallest] - (smallest == length) > 1 else present[1] if len(present) > 1 else capacity
            partner = int(present[present <= room][-1])
            if partner != room and smallest + second <= room:
                break
            times = int(here // 2 if partner == length else min(here, counts[partner]))
            plan.add([length, partner], times)
            counts[length] -= times
            counts[partner] -= times


def best_fit(counts: np.ndarray, plan: Plan) -> None:
    """Put the pieces, longest first, where they leave the least room; equal sequences move together."""
    open_bins: dict[int, list[tuple[int, list[int]]]] = {}
    for length in range(plan.capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in open_bins if r >= length), default=plan.capacity)
            times, held = open_bins[room].pop() if room in open_bins else (left, [])
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            each = min(room // length, left)
            filled = min(times, left // each)
            if times > filled and held:
                open_bins.setdefault(room, []).append((times - filled, held))
            open_bins.setdefault(room - each * length, []).append((filled, held + [length] * each))
            left -= each * filled
        counts[length] = 0
    for bins in open_bins.values():
        for times, held in bins:
            plan.add(held, times)


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """`counts[n]` is the number of pieces of length n, for n up to `capacity`."""
    counts, plan = counts.copy(), Plan(capacity)
    reduce_dominated(counts, plan)
    best_fit(counts, plan)
    return plan


def pack(documents: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece with its sequence and its place there.

    The pieces are written once, without their tokens. Each gets its place among
    the pieces of its length from a count per length and salt, so a common length
    is numbered by many tasks. The plan holds at most one run per piece of a
    sequence for each of `capacity` lengths, whatever the size of the input.
    """
    pieces = materialize(pieces_of(documents, ranks_file, capacity, end_id), "pieces")
    salts = 32 + pieces.count() // 500_000
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("salt")) - F.col("n")
    groups = groups.select("length", "salt", before.alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:int>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, (length.astype(np.int64) << 48) + rank, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(runs[run, 2] + rank - runs[run, 1]),
                                           pa.array(runs[run, 3].astype(np.int32))], ["sequence_id", "offset"])

    rank = F.row_number().over(W.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1 + F.col("before")
    return (salted.join(groups, ["length", "salt"]).withColumn("rank", rank.cast("long"))
            .withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    "place.sequence_id", F.col("place.offset").cast("long").alias("offset")))
