"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, the phrases into phrases of phrases, and so on. Where a
phrase starts depends on a few symbols around it alone, by deterministic coin
tossing: a symbol's label names the lowest bit in which it differs from the symbol
before it. Labelling the labels again leaves few values, and a phrase starts at each
label larger than both neighbours. A phrase's name is a hash of what it holds. So
equal passages get equal names inside, wherever they stand in their texts.

A fingerprint keeps the smallest name in each of `SLOTS` classes of names. From the
classes in which two fingerprints agree follows the share of phrases that their texts
have in common. Equal texts have equal fingerprints. A missing text counts as empty;
empty texts are like each other and unlike all others. Texts of over `PIECE` bytes are
parsed piece by piece, which bounds memory and touches only phrases at the seams.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix

SLOTS = 128
#: Phrases from this level on are names to compare, about six bytes long and more.
#: A phrase that is a whole text counts on any level.
LEAST_LEVEL = 2
PIECE = 300_000
NO_NAME, NO_VALUE = np.uint64(2**64 - 1), np.uint16(0xFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus that bit's value.

    Neighbours that differ get labels that differ. The first symbols of texts are compared with nothing.
    """
    one = symbols.dtype.type(1)
    change = np.empty_like(symbols)
    change[1:] = symbols[1:] ^ symbols[:-1]
    change[first] = one
    place = np.bitwise_count((change & -change) - one)
    return (2 * place + ((symbols >> place.astype(symbols.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def _labels_of_pairs(values: int) -> np.ndarray:
    """The label of each symbol below `values`, by `values` times the one before it plus itself."""
    before, symbol = np.divmod(np.arange(values * values, dtype=np.int64), values)
    change = np.where(before == symbol, 1, before ^ symbol)
    place = np.bitwise_count((change & -change) - 1).astype(np.int64)
    return (2 * place + (symbol >> place & 1)).astype(np.uint8)


_OF_BYTES, _OF_16 = _labels_of_pairs(256), _labels_of_pairs(16)


def toss_small(symbols: np.ndarray, first: np.ndarray, table: np.ndarray, values: int) -> np.ndarray:
    """`toss` for bytes or labels, read from a table."""
    pairs = symbols.astype(np.uint16)
    pairs[1:] += symbols[:-1] * np.uint16(values)
    labels = table[pairs]
    labels[first] = symbols[first] & 1
    return labels


def phrases(symbols: np.ndarray, first: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts, and where each text's phrases start.

    `first` holds the place of each text's first symbol; no text is empty.
    """
    new = np.empty(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    runs = np.flatnonzero(new)
    symbols, lengths = symbols[runs], np.diff(np.append(runs, len(new)))
    first = np.searchsorted(runs, first)
    if symbols.dtype == np.uint8:
        labels = toss_small(symbols, first, _OF_BYTES, 256)
    else:
        labels = toss(toss(symbols, first), first)
    for _ in range(2):
        labels = toss_small(labels, first, _OF_16, 16)
    start = np.zeros(len(symbols), bool)
    start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    start[first[1:] - 1] = False
    start[first] = True
    starts = np.flatnonzero(start)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    held = mix(symbols.astype(np.uint64) * _SPREAD + (place * 1024 + lengths + (level << 40)).astype(np.uint64))
    return mix(np.add.reduceat(held, starts)), np.searchsorted(starts, first)


def smallest_names(texts: list[bytes]) -> np.ndarray:
    """The smallest name of each class, one row per text."""
    smallest = np.full((len(texts), SLOTS), NO_NAME)
    flat, group, size = smallest.reshape(-1), [], 0
    pieces = ((owner, text[begin : begin + PIECE]) for owner, text in enumerate(texts) for begin in range(0, len(text), PIECE))
    for owner, piece in pieces:
        if size + len(piece) > PIECE:
            add_names(flat, group)
            group, size = [], 0
        group.append((owner, piece))
        size += len(piece)
    if group:
        add_names(flat, group)
    return smallest


def add_names(smallest: np.ndarray, pieces: list[tuple[int, bytes]]) -> None:
    """Parse pieces of texts level by level, until each is one phrase."""
    owners = np.array([owner for owner, _ in pieces])
    sizes = np.array([len(piece) for _, piece in pieces])
    symbols, level = np.frombuffer(b"".join(piece for _, piece in pieces), np.uint8), 0
    while len(owners):
        level += 1
        symbols, first = phrases(symbols, np.cumsum(sizes) - sizes, level)
        sizes = np.diff(np.append(first, len(symbols)))
        whole = np.repeat(sizes == 1, sizes)
        named = slice(None) if level >= LEAST_LEVEL else whole
        names, places = symbols[named], np.repeat(owners * SLOTS, sizes)[named]
        np.minimum.at(smallest, places + (names % SLOTS).astype(np.int64), names // SLOTS)
        symbols, owners, sizes = symbols[~whole], owners[sizes > 1], sizes[sizes > 1]


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of 16-bit values per text."""
    smallest = smallest_names(texts)
    values = np.minimum(mix(smallest) >> np.uint64(48), NO_VALUE - 1).astype(np.uint16)
    return np.where(smallest == NO_NAME, NO_VALUE, values)


def likeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The estimated share of phrases in common, row by row, from 0 to 1."""
    named = ((some != NO_VALUE) | (others != NO_VALUE)).sum(1)
    equal = ((some == others) & (some != NO_VALUE)).sum(1)
    return np.where(named == 0, 1.0, 2 * equal / np.maximum(named + equal, 1))


def written(rows: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [base64.b64encode(row.astype("<u2").tobytes()).decode() for row in rows]


def read(texts: list[str]) -> np.ndarray:
    return np.array([np.frombuffer(base64.b64decode(text), "<u2") for text in texts], np.uint16).reshape(-1, SLOTS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text."""
    @F.arrow_udf("string")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(written(fingerprints(batch.to_pylist())), pa.string())

    return prints(F.coalesce(text.cast("binary"), F.lit(b"")))


def alike(one: Column, other: Column) -> Column:
    """How much two columns of fingerprints have in common, from 0 to 1; null where one is null."""
    @F.arrow_udf("double")
    def shares(some: pa.Array, others: pa.Array) -> pa.Array:
        known = [(a, b) for a, b in zip(some.to_pylist(), others.to_pylist(), strict=True) if a is not None and b is not None]
        found = iter(likeness(read([a for a, _ in known]), read([b for _, b in known])).tolist())
        return pa.array([None if a is None or b is None else next(found)
                         for a, b in zip(some.to_pylist(), others.to_pylist(), strict=True)], pa.float64())

    return shares(one, other)


STABILITY = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def compare_edited(rows: pa.Table) -> pa.Table:
    """Results of all rows but the last, each compared with the one after it. Rows marked `guest` get none."""
    texts = rows["text"].to_pylist()
    edited = [text[: (len(text) + 1) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
    edited = [text.encode() for text in edited]
    own, changed = fingerprints([text.encode() for text in texts]), fingerprints(edited)
    found = pa.table({"doc_id": rows["doc_id"][:-1], "n_chars": [len(text) for text in texts[:-1]],
                      "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
                      "fingerprint": written(own[:-1]), "edited_fingerprint": written(changed),
                      "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:])})
    return found.filter(pc.invert(rows["guest"][:-1]))


def stability(documents: DataFrame, range_bytes: int = 16_000_000, step: int = 500) -> DataFrame:
    """How well fingerprints recognise documents whose second half was replaced.

    The last half of each text, rounded down, gives way to as many first characters
    of the next document in descending order of doc_id; after the last comes the
    first. One row per document compares its fingerprint with those of the edited
    text and of the next document. A missing doc_id counts as the smallest, and rows
    of equal doc_id follow the order of their texts.

    The order is cut into ranges of about `range_bytes` of text. Each range is sorted
    by one task and read as a stream, and gets a copy of the document that opens the
    next range, so texts are shuffled once and no task sees more than its ranges.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ranges = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes
    laid = documents.select(place.alias("place")).repartitionByRange(ranges, F.desc("place"))
    opening = sorted((row[0] for row in laid.groupBy(F.spark_partition_id()).agg(F.max("place").alias("place")).select("place").collect()),
                     reverse=True)
    if not opening:
        return documents.sparkSession.createDataFrame([], STABILITY)
    known, steps = F.lit(np.array(opening)), [2**i for i in reversed(range(len(opening).bit_length()))]
    number = F.aggregate(F.lit(np.array(steps, np.int32)), F.lit(0), lambda at, more: F.when(
        F.get(known, at + more) >= F.col("place"), at + more).otherwise(at))
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("range") - 1, F.lit(len(opening))).alias("range"), F.lit(True).alias("guest"))
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
            .withColumn("range", number)
            .withColumn("at", F.explode(F.when(F.get(known, F.col("range")) == F.col("place"), F.array(own, guest)).otherwise(F.array(own))))
            .select("at.range", "at.guest", "place", "doc_id", "text")
            .repartition(len(opening), "range").sortWithinPartitions("range", "guest", F.desc("place"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for begin in range(0, len(batch), step):
                some = pa.Table.from_batches([batch.slice(begin, step)])
                some = pa.concat_tables([last, some]) if last else some
                last = some.slice(len(some) - 1)
                if len(some) > 1:
                    yield from compare_edited(some).to_batches()

    return rows.select("doc_id", "text", "guest").mapInArrow(compare, STABILITY)
