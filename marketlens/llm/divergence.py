"""Which words set a source of documents apart from the others in its language.

The words of every language that occur in enough of its documents are counted again
for each source, and each source's relative frequencies are compared with those of
every other source and of the whole language.

1. A first pass over the documents counts in how many of them each word occurs.
   That count is exact; only words with at least `min_documents` stay.
2. Each shard of the kept words becomes a minimal perfect hash: a table that gives
   every word of the shard its own slot, without gaps. A word that was not kept also
   gets a slot, so the words themselves are stored beside it and compared.
3. The tables are broadcast, up to `table_bytes` of words at a time. A second pass
   over the documents adds each occurrence to the slot of its word in a dense array
   for its source. Beyond `table_bytes` there are more such passes, each with the
   next tables, so memory stays bounded.
4. One task compares all sources of a language over the words of one shard. The
   shards' sums add up to the result.

A missing text, language or source counts as ''. Repeated rows count as often as
they occur. A source without kept words still takes part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.words import mix
from marketlens.session import materialize

_LETTERS = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256))
_STEP, ALL = np.uint64(0x9E3779B97F4A7C15), 2**64 - 1
TABLES = "lang string, shard int, shards int, terms array<binary>, pilots binary"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and characters outside ASCII, with A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


def hash_of(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term)


def shard_of(value: int, shards: int) -> int:
    return (value >> 32) * shards >> 32


def slots(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """The slot that each hash gets with a pilot."""
    return ((mix(hashes ^ (pilots * _STEP + _STEP)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def slot(value: int, pilot: int, size: int) -> int:
    """`slots` for one hash."""
    value ^= (pilot + 1) * 0x9E3779B97F4A7C15 & ALL
    value = (value ^ value >> 33) * 0xFF51AFD7ED558CCD & ALL
    return ((value ^ value >> 29) >> 32) * size >> 32


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A pilot for each bucket of hashes, and the slot of each hash: 0 to n - 1, each once.

    Large buckets choose first. A bucket takes the first pilot that puts all its
    hashes into free slots of their own.
    """
    size = len(hashes)
    buckets = 1 + size // 4
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    starts = np.cumsum(counts) - counts
    pilots, taken, place = np.zeros(buckets, np.uint32), np.zeros(size, bool), np.zeros(size, np.int64)
    for number in np.argsort(-counts, kind="stable"):
        held = order[starts[number] : starts[number] + counts[number]]
        if not len(held):
            break
        for first in (16 * 2**i for i in range(20)):
            found = slots(hashes[held], np.arange(first, 2 * first, dtype=np.uint64)[:, None], size)
            fits = ~taken[found].any(1) & (np.diff(np.sort(found, axis=1), axis=1) > 0).all(1)
            if fits.any():
                pilots[number] = first + int(fits.argmax())
                place[held] = found[fits.argmax()]
                taken[place[held]] = True
                break
        else:
            raise ValueError("no perfect hash: two words have the same hash")
    return pilots, place


def build_table(shard: pa.Table) -> pa.Table:
    """One row with the shard's words in the order of their slots."""
    terms = shard["term"].to_pylist()
    pilots, place = perfect_hash(np.array([hash_of(term) for term in terms], np.uint64))
    ordered = [terms[at] for at in np.argsort(place)]
    return pa.table({"lang": shard["lang"][:1], "shard": shard["shard"][:1], "shards": shard["shards"][:1],
                     "terms": pa.array([ordered], pa.list_(pa.binary())), "pilots": [pilots.tobytes()]})


class Slots(dict):
    """Word -> its slot among all words of one language in the broadcast tables, or -1.

    Looks words up in the perfect hashes and remembers up to `room` of them.
    """

    def __init__(self, tables: dict[int, tuple[int, pa.Array, memoryview]], shards: int, room: int = 300_000):
        super().__init__()
        self.tables, self.shards, self.room = tables, shards, room

    def __missing__(self, term: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        self[term] = found = self.find(term)
        return found

    def find(self, term: bytes) -> int:
        value = hash_of(term)
        table = self.tables.get(shard_of(value, self.shards))
        if table is None:
            return -1
        first, terms, pilots = table
        place = slot(value, pilots[value % len(pilots)], len(terms))
        return first + place if terms[place].as_py() == term else -1


def load_tables(tables: pa.Table) -> tuple[dict[str, Slots], dict[str, tuple[np.ndarray, np.ndarray]]]:
    """By language: the slots of words, and the shards with their first slots."""
    held: dict[str, dict] = defaultdict(dict)
    shards, total = {}, Counter()
    for at in range(len(tables)):
        lang, terms = tables["lang"][at].as_py(), tables["terms"][at].values
        held[lang][tables["shard"][at].as_py()] = total[lang], terms, memoryview(tables["pilots"][at].as_py()).cast("I")
        shards[lang] = tables["shards"][at].as_py()
        total[lang] += len(terms)
    firsts = {lang: (np.array(list(parts)), np.array([first for first, _, _ in parts.values()] + [total[lang]])) for lang, parts in held.items()}
    return {lang: Slots(parts, shards[lang]) for lang, parts in held.items()}, firsts


def document_counts(documents: DataFrame, room: int) -> DataFrame:
    """In how many documents of its language each word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()),
                                                  pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                seen[lang].update(set(terms_of(text.as_py())))
                if len(seen[lang]) > room:
                    yield from rows()
        yield from rows()

    return documents.select("lang", "text").mapInArrow(count, "lang string, term binary, n long")


def count_again(documents: DataFrame, tables: pa.Table, slots_at_once: int) -> DataFrame:
    """Occurrences of the tables' words in each source: `lang`, `shard`, `source`, `slot`, `n`.

    Every source also gets a row without a slot. A task keeps dense arrays of up to
    `slots_at_once` slots and passes on what it has counted when it needs more.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_lang, firsts = load_tables(shared.value)
        dense: dict[tuple[str, str], np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in dense.items():
                found = np.flatnonzero(counts)
                shards, first = firsts.get(lang, (np.empty(0, np.int64), np.zeros(1, np.int64)))
                part = np.searchsorted(first, found, side="right") - 1
                size = len(found) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([None, *shards[part].tolist()], pa.int32()), pa.array([source] * size, pa.string()),
                     pa.array([None, *(found - first[part]).tolist()], pa.int32()), pa.array([0, *counts[found].tolist()], pa.int64())],
                    ["lang", "shard", "source", "slot", "n"])
            dense.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                size = int(firsts[lang][1][-1]) if lang in firsts else 0
                if (lang, source) not in dense:
                    if dense and sum(map(len, dense.values())) + size > slots_at_once:
                        yield from rows()
                    dense[lang, source] = np.zeros(size, np.int64)
                if size:
                    terms = terms_of(text.as_py())
                    found = np.fromiter(map(of_lang[lang].__getitem__, terms), np.int64, len(terms))
                    np.add.at(dense[lang, source], found[found >= 0], 1)
        yield from rows()

    return documents.select("lang", "source", "text").mapInArrow(count, "lang string, shard int, source string, slot int, n long")


def frequencies(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """1 + the whole billionths in (count + 2) / (total + 2 * kept), by long division in steps of a thousand."""
    rest, whole = counts + 2, np.zeros_like(counts)
    below = totals + 2 * kept
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + more
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(table: pa.Table, rows: pa.Table, top: int) -> pa.Table:
    """Distances between all sources of a language over the words of one shard, and each source's `top` words."""
    terms = table["terms"][0].as_py() if len(table) else []
    heads = rows.filter(pc.is_null(rows["slot"])).sort_by("source")
    sources, totals = heads["source"].to_pylist(), heads["n"].to_numpy()[:, None]
    kept = heads["kept"][0].as_py()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    held = rows.filter(pc.is_valid(rows["slot"]))
    at = np.searchsorted(np.array(sources, object), np.array(held["source"].to_pylist(), object)) if len(held) else np.empty(0, np.int64)
    counts[at, held["slot"].to_numpy()] = held["n"].to_numpy()
    found: list[tuple[str, str, str, int]] = []
    if terms:
        own = frequencies(counts, totals, kept)
        whole = frequencies(counts.sum(0), totals.sum(), kept)
    for number, source in enumerate(sources):
        sums = distance(own[number], own).sum(1).tolist() if terms else [0] * len(sources)
        found += [(source, "pair", other, value) for other, value in zip(sources, sums, strict=True) if other != source]
        if terms:
            more = np.flatnonzero((counts[number] > 0) & (own[number] > whole))
            values = distance(own[number, more], whole[more])
            if len(more) > top:
                least = -np.partition(-values, top - 1)[top - 1]
                more, values = more[values >= least], values[values >= least]
            best = sorted(zip((-values).tolist(), (terms[at] for at in more), strict=True))[:top]
            found += [(source, "term", term.decode("utf-8", "replace"), -value) for value, term in best]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    lang = pa.array([rows["lang"][0].as_py()] * len(found), pa.string())
    return pa.table([lang, *(pa.array(column, kind) for column, kind in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True))],
                    ["lang", "source", "part", "item", "value"])


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10, shard_terms: int = 1000,
                      table_bytes: int = 64_000_000, slots_at_once: int = 16_000_000, room: int = 500_000) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value` and `rank` (from 1 per source and part, largest value first).

    Part `pair` compares a source with each other one of its language, part `term`
    lists the `top` words that the source uses more than its language does. A word's
    value is (p - q)² / (p + q), rounded down, with frequencies p and q in billionths;
    a pair's value is the sum over all kept words.
    """
    rows = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")],
                            F.col("text").cast("binary").alias("text"))
    kept = (document_counts(rows, room).groupBy("lang", "term").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_documents).select("lang", "term"))
    kept = materialize(kept, "kept_terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))

    @F.arrow_udf("int")
    def shard(terms: pa.Array, shards: pa.Array) -> pa.Array:
        return pa.array([shard_of(hash_of(term), count) for term, count in zip(terms.to_pylist(), shards.to_pylist(), strict=True)], pa.int32())

    shards = (1 + F.floor(F.col("kept") / shard_terms)).cast("int")
    tables = (kept.join(sizes, "lang").withColumn("shards", shards).withColumn("shard", shard("term", "shards"))
              .groupBy("lang", "shard").applyInArrow(build_table, TABLES))
    tables = materialize(tables, "term_tables")
    weight = F.aggregate("terms", F.lit(0).cast("long"), lambda total, term: total + F.octet_length(term) + 12)
    passes = 1 + (tables.agg(F.sum(weight)).first()[0] or 0) // table_bytes
    counts = None
    for number in range(passes):
        part = tables.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == number).toArrow().combine_chunks()
        more = count_again(rows, part, slots_at_once)
        counts = more if counts is None else counts.unionByName(more)
    counts = materialize(counts.groupBy("lang", "shard", "source", "slot").agg(F.sum("n").alias("n")), "term_counts")
    heads = (counts.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(sizes, "lang", "left")
             .join(tables.select("lang", "shard"), "lang", "left")
             .select("lang", F.coalesce("shard", F.lit(-1)).alias("shard"), "source", F.lit(None).cast("int").alias("slot"), "n",
                     F.coalesce("kept", F.lit(0)).alias("kept")))
    every = heads.unionByName(counts.where("slot IS NOT NULL").withColumn("kept", F.lit(0).cast("long")))
    found = (tables.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard"))
             .applyInArrow(lambda table, rows: compare(table, rows, top), "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
