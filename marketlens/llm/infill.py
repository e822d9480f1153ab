"""Fill-in-the-middle examples: documents cut in three and put in another order,
so that a model learns to write what belongs between two given parts.

Each byte of a text gets a class: inside a word, a word's last byte, blank or line
break. A wavelet matrix over the classes of many texts at once answers how many
bytes of a class lie before any position. Sums of such ranks count words, lines
or characters, and a bisection on them finds where the n-th one ends. Both cuts of
all texts are located together, without a list of the words of any text.

A unit starts where the one before it ends, so blanks belong to the word after
them; what is left after the last end is a unit of its own. A missing or empty
text has no units and stays plain, as does a text that contains one of the marks.
Rows without a key are cut like one another. Repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

INSIDE, FURTHER, LAST, LAST_FURTHER, BLANK, BREAK = range(6)
#: The classes of bytes that end a unit. A character is counted at its first byte.
ENDS = {"words": (LAST, LAST_FURTHER), "lines": (BREAK,)}
CHARACTERS = (INSIDE, LAST, BLANK, BREAK)

_CLASS = np.full(256, INSIDE, np.uint8)
_CLASS[0x80:0xC0] = FURTHER
_CLASS[[0x20, *range(0x09, 0x0E)]] = BLANK
_CLASS[0x0A] = BREAK


class WaveletMatrix:
    """Counts of each symbol before any position of a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        word, low = places >> 6, (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & low)

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs before each place."""
        first = np.zeros(1, np.int64)
        for bit, packed, before, zeros in self.levels:
            ones, skipped = self._ones(packed, before, places), self._ones(packed, before, first)
            places, first = (zeros + ones, zeros + skipped) if symbol >> bit & 1 else (places - ones, first - skipped)
        return places - first

    def count(self, symbols: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(symbol, places) for symbol in symbols)


class Units:
    """The units of many texts that lie one after another in `data`, from `edges[i]` to `edges[i + 1]`."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, unit: str):
        classes = _CLASS[data]
        self.starts, self.ends, self.marks = edges[:-1], edges[1:], ENDS[unit]
        blank_next = np.append(classes[1:] >= BLANK, True)
        blank_next[self.ends[self.ends > self.starts] - 1] = True
        classes[blank_next & (classes < BLANK)] += LAST
        self.matrix = WaveletMatrix(classes, 3)
        self.before = self.matrix.count(self.marks, self.starts)
        self.whole = self.matrix.count(self.marks, self.ends) - self.before
        rest = np.zeros(len(self.starts), bool)
        some = self.ends > self.starts
        rest[some] = ~np.isin(classes[self.ends[some] - 1], self.marks)
        self.total = self.whole + rest

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """Where the unit of this number, from 1, ends in each text; for 0, where the text starts."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.matrix.count(self.marks, middle) - self.before >= number
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low

    def characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.matrix.count(CHARACTERS, ends) - self.matrix.count(CHARACTERS, starts)


def slices(texts: pa.LargeBinaryArray, most_bytes: int) -> Iterator[pa.LargeBinaryArray]:
    """The texts in runs of up to `most_bytes` together; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end


def rearrange(texts: pa.LargeBinaryArray, forms: list[str], draws: list[np.ndarray], unit: str) -> list[pa.Array]:
    """Number of units, characters of prefix and middle, and output of each text.

    Each draw, taken modulo the number of units plus one, is a cut.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2].slice(edges[0], edges[-1] - edges[0]) if edges[-1] > edges[0] else pa.py_buffer(b"")
    edges = edges - edges[0]
    units = Units(np.frombuffer(data, np.uint8), edges, unit)
    cuts = np.sort([draw % (units.total + 1) for draw in draws], axis=0)
    first, second = units.end_of(cuts[0]), units.end_of(cuts[1])
    view, outputs = memoryview(data), []
    for form, start, a, b, end in zip(forms, edges[:-1].tolist(), first.tolist(), second.tolist(), edges[1:].tolist(), strict=True):
        prefix, middle, suffix = view[start:a], view[a:b], view[b:end]
        parts = {"plain": [view[start:end]], "psm": [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle],
                 "spm": [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]}[form]
        outputs.append(b"".join(parts))
    plain = np.array([form == "plain" for form in forms])
    return [pa.array(units.total), pa.array(units.characters(units.starts, first), mask=plain),
            pa.array(units.characters(first, second), mask=plain), pa.array(outputs, pa.binary())]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   unit: str = "words", name: str = "infill", chunk_bytes: int = 16_000_000) -> DataFrame:
    """Documents with a struct column of `n`, `form`, `prefix_chars`, `middle_chars` and `text`.

    Of all texts, `percent` % are rearranged, and of those `suffix_first` % have the
    suffix before the prefix (form `spm`, else `psm`); the others are `plain`. `n` is
    the number of units, `words` or `lines`. Seed and key of a row decide its form and
    cuts, whatever the other rows are. A column that has the name of the added one is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * group, 8), 16, 10).cast("long") for group in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = [F.contains(text, F.lit(mark.decode())) for mark in (PREFIX, SUFFIX, MIDDLE)]
    form = (F.when((text == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))

    @F.arrow_udf("struct<n:long,prefix_chars:long,middle_chars:long,text:binary>")
    def rearranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, forms, one, other in batches:
            parts, begin = [], 0
            for some in slices(texts.cast(pa.large_binary()), chunk_bytes):
                here = slice(begin, begin + len(some))
                begin = here.stop
                parts.append(pa.StructArray.from_arrays(
                    rearrange(some, forms[here].to_pylist(), [draw[here].to_numpy() for draw in (one, other)], unit),
                    ["n", "prefix_chars", "middle_chars", "text"]))
            yield pa.concat_arrays(parts)

    found = documents.withColumn(name, F.struct(form.alias("form"), rearranged(text.cast("binary"), form, *draws[:2]).alias("made")))
    made = F.col(f"{name}.made")
    return found.withColumn(name, F.struct(made["n"].alias("n"), F.col(f"{name}.form"), made["prefix_chars"].alias("prefix_chars"),
                                           made["middle_chars"].alias("middle_chars"), made["text"].cast("string").alias("text")))


def restore(text: Column, form: Column) -> Column:
    """The document that a text of this form was made from."""
    parts = F.split(text, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
