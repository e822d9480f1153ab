"""Divergence of sources against exact fractions, on documents made up for the test."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from marketlens.llm.divergence import perfect_hash, source_divergence, frequencies, hash_of, slot, slots


def plainly(rows, least, top):
    documents = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
                 for text, lang, source in rows]
    in_documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in documents:
        in_documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in in_documents[lang].items() if n >= least]

        def p_of(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + floor(Fraction(10**9 * (count[term] + 2), total + 2 * len(kept))) for term in kept}

        sources = {source: count for (other, source), count in counts.items() if other == lang}
        whole = p_of(sum(sources.values(), Counter()))
        own = {source: p_of(count) for source, count in sources.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            words = [(-far(p[t], whole[t]), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["The", "of", "été", "ß", "日本", "x-ray", "a1b", "don't", *(f"{a}{b}{c}" for a in "abcd" for b in "eiou" for c in "rst")]
    texts = [(" ".join(pick.choices(words[i % 5:], k=pick.randrange(60))), pick.choice(["en", "en", "fr", None]), f"s{min(i % 9, 5)}")
             for i in range(400)]
    return texts + [(None, "en", "empty"), ("", None, None), ("rare words only", "xx", "a"), ("other ones", "xx", "b"), ("one", "yy", "alone"),
                    ("the " * 50_000, "en", "s1"), ("été", "fr", "É"), ("été", "fr", "z")]


@pytest.mark.parametrize("settings", [{}, {"shard_terms": 3, "table_bytes": 300, "slots_at_once": 40, "room": 10}])
def test_results_are_exact(spark, rows, settings):
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, shard int, term string")
    got = source_divergence(table, min_documents=4, top=5, **settings).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(plainly(rows, 4, 5))


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 3000])
def test_every_word_gets_its_own_slot(size):
    hashes = np.array([hash_of(b"%d" % i) for i in range(size)], np.uint64)
    pilots, place = perfect_hash(hashes)
    assert sorted(place.tolist()) == list(range(size))
    own = pilots[hashes % np.uint64(len(pilots))]
    assert (slots(hashes, own.astype(np.uint64), size) == place).all()
    assert [slot(value, pilot, size) for value, pilot in zip(hashes.tolist(), own.tolist())] == place.tolist()


def test_frequencies_of_very_large_counts_are_exact():
    count, total = 3 * 10**14 + 7, 8 * 10**15 + 1
    assert frequencies(np.array([count]), np.array([total]), 10**6)[0] == 1 + 10**9 * (count + 2) // (total + 2 * 10**6)
