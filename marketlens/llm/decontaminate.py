"""Finding benchmark passages in documents with a suffix automaton.

The automaton holds every run of words of all benchmark items. Reading a
document word by word, it always knows the longest run of words ending here that
some item contains. Where that run is as long as a window, the window is looked
up to learn which items have it, and its words are marked. A window is `width`
consecutive words of an item; a shorter item is a window as a whole.

Items without words match nothing, and documents without words are never
contaminated. Repeated items count once per item_id; one without an id counts as
the id "".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import plain_words
from marketlens.session import materialize

#: The words of `plain_words`, in their places.
PLAIN_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")

FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


class Passages:
    """Generalised suffix automaton over the words of the items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        runs = [(name, [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words])
                for name, words in items if words]
        for _, run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        self.shortest = min((min(width, len(run)) for _, run in runs), default=width)
        #: Windows by automaton state and length, with the items that have them.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, run in runs:
            size, state, length = min(width, len(run)), 0, 0
            for word in run:
                state, length = self.step(state, length, word)
                if length >= size:
                    while self.longest[self.link[state]] >= size:
                        state = self.link[state]
                    length = min(length, self.longest[state])
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        #: The nearest state with windows among a state and the shorter runs that it ends with.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _copy(self, state: int, target: int, word: int) -> int:
        """Split off the runs of `target` that are no longer than `state`'s by one word."""
        copy = len(self.link)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.longest.append(self.longest[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._copy(last, known, word)
        new = len(self.link)
        self.next.append({})
        self.link.append(0)
        self.longest.append(self.longest[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.longest[target] == self.longest[last] + 1
            self.link[new] = target if exact else self._copy(last, target, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest known run that ends with `word`, given the one before it."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.longest[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def find(self, words: list[bytes]) -> tuple[list[dict[str, int]], set[str]]:
        """Spans of words inside windows, and the items that have the windows.

        Only stretches of words that all occur in items, and that are long enough
        for the shortest window, are walked through the automaton.
        """
        numbers = np.fromiter((self.numbers.get(word, 0) for word in words), np.int64, len(words))
        gaps = np.concatenate([[-1], np.flatnonzero(numbers == 0), [len(words)]])
        spans: list[dict[str, int]] = []
        items: set[str] = set()
        for gap in np.flatnonzero(np.diff(gaps) > self.shortest):
            state = length = 0
            begin, stop = int(gaps[gap]) + 1, int(gaps[gap + 1])
            for at, word in enumerate(numbers[begin:stop].tolist(), begin + 1):
                state, length = self.step(state, length, word)
                holder, widest = self.nearest[state], 0
                while holder > 0:
                    for size, names in self.windows[holder].items():
                        if size <= length:
                            widest = max(widest, size)
                            items |= names
                    holder = self.nearest[self.link[holder]]
                if widest:
                    start = at - widest
                    while spans and start <= spans[-1]["end"]:
                        start = min(start, spans.pop()["start"])
                    spans.append({"start": start, "end": at})
        return spans, items


def scan(text: Column, passages: Passages) -> Column:
    """Word count, spans of words inside windows and matching items of each text."""
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                words = plain_words(text.as_py())
                spans, items = passages.find(words)
                rows.append({"n_words": len(words), "spans": spans, "items": sorted(items)})
            yield pa.array(rows, _FOUND)

    return found(text.cast("binary"))


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = 13, one_in: int = 20,
                  item_chars: int = 50_000_000) -> DataFrame:
    """Documents with `n_words`, `n_hit`, `items` and `contaminated` in a struct column `benchmark_overlap`.

    A document is contaminated if at least one in `one_in` of its words, and at least
    one at all, lie in windows. An automaton covers at most about `item_chars` characters of
    items: a larger benchmark is split by item_id, and the documents are read once
    for each part, so memory stays bounded.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // item_chars
    name = "benchmark_overlap"
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow().to_pylist()
        passages = Passages([(row["item_id"], plain_words(row["text"])) for row in rows], width)
        if part == 0:
            documents = documents.withColumn(name, scan(F.col("text"), passages))
        else:
            both = F.struct(F.col(name).alias("a"), scan(F.col("text"), passages).alias("b"))
            documents = materialize(documents, "decontaminate").withColumn(name, both).withColumn(name, F.struct(
                f"{name}.a.n_words", F.concat(f"{name}.a.spans", f"{name}.b.spans").alias("spans"),
                F.concat(f"{name}.a.items", f"{name}.b.items").alias("items")))
    covered = F.aggregate(
        F.array_sort(f"{name}.spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["start"]))).alias("n"),
            F.greatest(so_far["end"], span["end"]).alias("end")),
        lambda total: total["n"].cast("long"))
    overlap = F.struct(F.col(f"{name}.n_words"), covered.alias("n_hit"), F.col(f"{name}.spans"),
                       F.array_sort(F.array_distinct(f"{name}.items")).alias("items"))
    documents = documents.withColumn(name, overlap)
    hit, words = F.col(f"{name}.n_hit"), F.col(f"{name}.n_words")
    return documents.withColumn(name, F.col(name).withField("contaminated", (hit > 0) & (hit * one_in >= words)))


def without_spans(text: bytes | None, spans: list[dict[str, int]]) -> bytes | None:
    """The text without these spans of words; what is left on both sides of a cut is joined by a space."""
    if not spans:
        return text
    places = [match.span() for match in PLAIN_WORD.finditer(text)]
    left, begin = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        left.append(text[begin : places[span["start"]][0]])
        begin = max(begin, places[span["end"] - 1][1])
    return b" ".join(part for part in (piece.strip() for piece in [*left, text[begin:]]) if part)


def remove_passages(documents: DataFrame, benchmark: DataFrame, width: int = 13, one_in: int = 20, longest: int = 50,
                    item_chars: int = 50_000_000) -> DataFrame:
    """Documents without the benchmark passages that are too long or take up too much of them.

    A run of hit words goes if it has more than `longest` words. All runs go if at least
    one in `one_in` of the document's words are hit. Shorter quotations in long documents
    stay. Other columns stay as they are, and so do texts without such runs, missing ones among them.
    """
    found = find_passages(documents, benchmark, width, one_in, item_chars)
    overlap = F.col("benchmark_overlap")
    merged = F.aggregate(F.array_sort(overlap["spans"]), F.array().cast("array<struct<start:int,end:int>>"), lambda runs, span: F.when(
        F.coalesce(F.get(runs, F.size(runs) - 1)["end"] >= span["start"], F.lit(False)),
        F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(F.struct(
            F.get(runs, F.size(runs) - 1)["start"].alias("start"), F.greatest(F.get(runs, F.size(runs) - 1)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(runs, F.array(span))))
    gone = F.filter(merged, lambda run: overlap["contaminated"] | (run["end"] - run["start"] > longest))

    @F.arrow_udf("binary")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(text.as_py(), span.as_py()) for text, span in zip(texts, spans, strict=True)], pa.binary())

    kept = [F.col(f"`{column}`") for column in documents.columns if column not in ("text", "benchmark_overlap")]
    found = found.select(*kept, "text", gone.alias("benchmark_overlap"))
    return found.select(*[F.when(F.size("benchmark_overlap") > 0, cleaned(F.col("text").cast("binary"), F.col("benchmark_overlap")).cast("string"))
                          .otherwise(F.col("text")).alias("text") if column == "text" else F.col(f"`{column}`")
                          for column in documents.columns if column != "benchmark_overlap"])
