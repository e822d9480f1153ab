"""Removing long passages that an earlier document already has.

A passage is a window of `width` consecutive words. It is removed from a document
if a document with a smaller doc_id has the same words in a row.

1. Anchors: every document's words are cut into blocks of half a window that do
   not overlap. Any window holds at least one whole block, wherever it starts.
   Every run of half a window in every document is looked up among the blocks of
   the others.
2. Extension: around each hit, the whole windows are compared. The smallest
   doc_id that has a window owns it, and neighbouring windows that belong to
   earlier documents join into maximal repeats, which are cut out.

Documents are handled in chunks of about `chunk_bytes` of text, and hashes are
matched in as many shards. A chunk reports a hash once, however many of its
documents have it, so a passage found in a third of all documents weighs little.
Only hashes travel between chunks and shards. Texts are shuffled once.

Documents without a doc_id count as the latest. Rows with equal ids never remove
passages from each other. Missing texts have no words. Hashes of windows have 64
bits.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import WordHashes, join_hashes, spaced_words, window_hashes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LAST = np.iinfo(np.int64).max
#: A block hash travels as 30 of its bits beside its shard, with two marks.
SHORT = np.uint64((1 << 30) - 1)
BLOCK, SEVERAL = np.uint64(1), np.uint64(2)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the 64-bit hashes; sorted hashes give sorted shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def short_form(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (shard_of(hashes, shards) << np.uint64(30)) | (hashes & SHORT)


def owners_of(chunk: pa.Table) -> np.ndarray:
    return chunk["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy()


def runs_of(hashes: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, in sorted values."""
    return np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)


def by_shard(chunk: int, hashes: np.ndarray, shards: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each shard that sorted hashes fall in, with its part of each column as bytes."""
    places = shard_of(hashes, shards).astype(np.int64)
    starts = runs_of(places)
    ends = np.append(starts, len(places))[1:]
    parts = {name: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
             for name, values in columns.items()}
    return pa.table({"shard": pa.array(places[starts], pa.int64()), "chunk": pa.array([chunk] * len(starts), pa.int64()), **parts})


def gathered(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows' bytes, and the row of each."""
    parts = [np.frombuffer(part.as_py(), kind) for part in column]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(part) for part in parts])


def by_chunk(shard: pa.Table, rows: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """Send values back to the chunks of their rows, in one row per chunk."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = runs_of(rows)
    ends = np.append(starts, len(rows))[1:]
    parts = {name: pa.array([values[order[a:b]].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())
             for name, values in columns.items()}
    return pa.table({"chunk": shard["chunk"].take(pa.array(rows[starts])).combine_chunks(), **parts})


class Finder:
    """The steps that run on one chunk or one shard."""

    def __init__(self, width: int, shards: int):
        self.half, self.shards, self.hashes = width // 2, shards, WordHashes()

    def runs(self, text: bytes | None) -> np.ndarray:
        return window_hashes(self.hashes.of(spaced_words(text)), self.half)

    def probes(self, chunk: pa.Table) -> pa.Table:
        """Each run of half a window once, marked if it is a block and if several documents here have it."""
        found = [self.runs(text.as_py()) for text in chunk["text"]]
        owner = np.repeat(owners_of(chunk), [len(one) for one in found])
        block = np.concatenate([np.arange(len(one)) % self.half == 0 for one in found])
        hashes = np.concatenate(found)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        starts = runs_of(hashes)
        if not len(starts):
            return by_shard(0, hashes, self.shards, {"probes": hashes.astype(np.uint32)})
        marks = np.logical_or.reduceat(block[order], starts) * BLOCK
        marks += (np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)) * SEVERAL
        hashes = hashes[starts]
        return by_shard(chunk["chunk"][0].as_py(), hashes, self.shards,
                        {"probes": ((hashes & SHORT) << np.uint64(2) | marks.astype(np.uint64)).astype(np.uint32)})

    def anchors(self, shard: pa.Table) -> pa.Table:
        """Blocks that occur in several documents, sent to every chunk that has them."""
        values, rows = gathered(shard["probes"], np.uint32)
        order = np.argsort(values >> 2, kind="stable")
        values, rows = values[order], rows[order]
        starts = runs_of(values >> 2)
        if not len(starts):
            return by_chunk(shard, rows, {"anchors": values})
        marks, sizes = np.bitwise_or.reduceat(values & 3, starts), np.diff(np.append(starts, len(values)))
        shared = np.repeat((marks & 1 > 0) & ((marks & 2 > 0) | (sizes > 1)), sizes)
        number = np.uint64(shard["shard"][0].as_py()) << np.uint64(30)
        return by_chunk(shard, rows[shared], {"anchors": number | (values[shared] >> 2).astype(np.uint64)})

    def windows(self, text: bytes | None, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that hold an anchor."""
        runs = self.runs(text)
        count = len(runs) - self.half
        if count <= 0 or not len(anchors):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        short = short_form(runs, self.shards)
        hit = anchors[np.minimum(np.searchsorted(anchors, short), len(anchors) - 1)] == short
        before = np.concatenate([[0], np.cumsum(hit)])
        starts = np.flatnonzero(before[self.half + 1 :] > before[: count])
        return starts, join_hashes(runs[starts], runs[starts + self.half])

    def claims(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Each window that holds an anchor, with the first document here that has it and whether others do."""
        anchors = np.unique(gathered(hits["anchors"], np.uint64)[0])
        found = [self.windows(text.as_py(), anchors)[1] for text in chunk["text"]]
        owner = np.repeat(owners_of(chunk), [len(one) for one in found])
        hashes = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        starts = runs_of(hashes)
        lowest = np.minimum.reduceat(owner, starts) if len(starts) else owner
        several = np.maximum.reduceat(owner, starts) != lowest if len(starts) else np.empty(0, bool)
        number = chunk["chunk"][0].as_py() if len(chunk) else 0
        return by_shard(number, hashes[starts], self.shards,
                        {"windows": hashes[starts], "owners": lowest, "several": several.astype(np.uint8)})

    def repeats(self, shard: pa.Table) -> pa.Table:
        """Windows with their owner, sent to the chunks where a later document has them."""
        hashes, rows = gathered(shard["windows"], np.uint64)
        owners, several = gathered(shard["owners"], np.int64)[0], gathered(shard["several"], np.uint8)[0]
        order = np.argsort(hashes, kind="stable")
        hashes, rows, owners, several = hashes[order], rows[order], owners[order], several[order]
        starts = runs_of(hashes)
        first = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(hashes)))) if len(starts) else owners
        later = (owners > first) | (several > 0)
        return by_chunk(shard, rows[later], {"windows": hashes[later], "owners": first[later]})

    def cut(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """The documents without the words of windows that earlier documents own."""
        anchors = np.unique(gathered(hits["anchors"], np.uint64)[0])
        known, first = gathered(hits["windows"], np.uint64)[0], gathered(hits["owners"], np.int64)[0]
        order = np.argsort(known)
        known, first = known[order], first[order]
        texts, totals, removed = [], [], []
        for text, owner in zip(chunk["text"], owners_of(chunk), strict=True):
            text = text.as_py()
            starts, hashes = self.windows(text, anchors) if len(known) else (np.empty(0, np.int64), known)
            if len(starts):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                starts = starts[(known[at] == hashes) & (first[at] < owner)]
            total = len(spaced_words(text))
            edges = np.zeros(total + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + 2 * self.half, -1)
            gone = np.cumsum(edges[:-1]) > 0
            totals.append(total)
            removed.append(int(gone.sum()))
            texts.append(without(text, gone) if removed[-1] else text)
        return pa.table({"others": chunk["others"], "text": pa.array(texts, pa.binary()),
                         "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def without(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words; what is left on both sides of a cut is joined by a space."""
    spans = [match.span() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return b" ".join(text[spans[a][0] : spans[b - 1][1]] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(documents: DataFrame, width: int = 50, chunk_bytes: int = 8_000_000, name: str = "repeats") -> DataFrame:
    """Documents with shortened texts and a struct column of `n_words` and `n_removed`.

    `width` must be even. Texts without repeats stay as they are. A column that
    already has the name of the added one is replaced.
    """
    if width < 2 or width % 2:
        raise ValueError("width must be even")
    chunks = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes
    finder = Finder(width, chunks)
    others = F.struct("doc_id", *[column for column in documents.columns if column not in ("doc_id", "text", name)])
    texts = documents.select(others.alias("others"), "doc_id", F.col("text").cast("binary").alias("text"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    grouped = texts.groupBy("chunk")
    anchors = (grouped.applyInArrow(lambda chunk: finder.probes(chunk), "shard long, chunk long, probes binary")
               .groupBy("shard").applyInArrow(lambda shard: finder.anchors(shard), "chunk long, anchors binary"))
    owned = (grouped.cogroup(anchors.groupBy("chunk"))
             .applyInArrow(lambda chunk, hits: finder.claims(chunk, hits),
                           "shard long, chunk long, windows binary, owners binary, several binary")
             .groupBy("shard").applyInArrow(lambda shard: finder.repeats(shard), "chunk long, windows binary, owners binary"))
    nothing = F.lit(b"")
    found = (anchors.withColumns({"windows": nothing, "owners": nothing})
             .unionByName(owned.withColumn("anchors", nothing)))
    kinds = f"others {texts.schema['others'].dataType.simpleString()}, text binary, n_words long, n_removed long"
    left = grouped.cogroup(found.groupBy("chunk")).applyInArrow(lambda chunk, hits: finder.cut(chunk, hits), kinds)
    return left.select(*[F.col("text").cast("string") if column == "text" else F.col(f"others.`{column}`")
                         for column in documents.columns if column != name], F.struct("n_words", "n_removed").alias(name))
