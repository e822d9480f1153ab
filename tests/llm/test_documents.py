"""Document operators against brute force on small tables made up for the tests,
with missing, empty, long and repeated texts and extra columns."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import quality, toxicity
from marketlens.llm.decontaminate import Passages, find_passages
from marketlens.llm.licenses import find_licenses
from marketlens.llm.near_duplicates import keep_one_of_each, near_duplicates
from marketlens.llm.packing import cut, load_encoding, pack, plan_packing
from marketlens.llm.repeats import remove_repeats

KINDS = "doc_id long, text string, chunk int, others string, benchmark_overlap int, class string, length int"


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "x", 2, "y", 3) for i, text in rows], KINDS)


@pytest.fixture(scope="module")
def odd_rows():
    pick = random.Random(4)
    words = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    base, shared = words(150), words(60)
    near = [[*base[:i * 12], "Changed", *base[i * 12 + 1:]] for i in range(12)]
    rows = [(i, " ".join(text)) for i, text in enumerate([base, *near])]
    rows += [(20 + i, " ".join(words(30) + shared + words(9 * i))) for i in range(6)]
    return rows + [(40, None), (41, ""), (42, " \n\t"), (43, "one"), (44, "One"), (45, " ".join(words(20000))), (None, "no id at all"),
                   (None, " ".join(base)), (3, rows[3][1]), (3, rows[3][1]), (50, " ".join(shared)), (51, " ".join(shared[:49]))]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_are_those_of_brute_force(spark, odd_rows, width, percent):
    sets = []
    for _, text in odd_rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for at, (doc, _) in enumerate(odd_rows):
        ids = [odd_rows[i][0] for i in range(len(sets)) if group[i] == group[at] and odd_rows[i][0] is not None]
        expected.append((doc, len(sets[at]), min(ids, default=None)))
    found = near_duplicates(documents(spark, odd_rows), width, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_one_of_each_group_stays_with_all_columns(spark, odd_rows):
    rows = documents(spark, odd_rows)
    left = keep_one_of_each(rows)
    assert left.columns == rows.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert ids.count(0) == 1 and ids.count(3) == 0 and {20, 21, 40, 41, 42, 43, 45, None} <= set(ids) and 44 not in ids
    assert keep_one_of_each(rows.limit(0)).count() == 0


def test_repeats_are_those_of_brute_force(spark, odd_rows):
    late = lambda doc: float("inf") if doc is None else doc
    split = [(late(doc), (text or "").split()) for doc, text in odd_rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, words in split:
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc for j in range(i, i + 50)}
        expected.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    rows = documents(spark, odd_rows)
    for size in (8_000_000, 3_000):  # one chunk and many
        left = remove_repeats(rows, chunk_bytes=size)
        assert left.columns == [*rows.columns, "repeats"]
        found = [(late(r["doc_id"]), r["repeats"]["n_words"], r["repeats"]["n_removed"], " ".join((r["text"] or "").split()))
                 for r in left.collect()]
        assert sorted(found) == sorted(expected)
    assert remove_repeats(rows.limit(0)).count() == 0


def windows_hit(words, items, width):
    hit, names = set(), set()
    for name, item in items:
        size = min(width, len(item))
        for i, j in itertools.product(range(len(item) - size + 1) if item else (), range(len(words) - size + 1)):
            if words[j:j + size] == item[i:i + size]:
                hit.update(range(j, j + size))
                names.add(name)
    return len(hit), names


def test_the_automaton_finds_every_window():
    pick = random.Random(8)
    for _ in range(150):
        draw = lambda low, high: [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(low, high))]
        items = [(str(i), draw(0, 9)) for i in range(pick.randint(0, 5))]
        words = draw(0, 40)
        spans, names = Passages(items, 4).find(words)
        assert (sum(s["end"] - s["start"] for s in spans), names) == windows_hit(words, items, 4)


def test_contamination_with_one_automaton_or_several(spark):
    items = spark.createDataFrame([(1, "a b c d e f"), (2, "x"), (3, None), (None, "q, R! s")], "item_id long, text string")
    rows = documents(spark, [(1, "A b-c d e nothing"), (2, "q r S x"), (3, None), (4, ""), (5, "b c d " + "z " * 80)])
    for size in (50_000_000, 8):
        found = {r["doc_id"]: r["benchmark_overlap"] for r in find_passages(rows, items, width=3, item_chars=size).collect()}
        assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"], found[i]["contaminated"]) for i in range(1, 6)] == [
            (6, 5, ["1"], True), (4, 4, ["", "2"], True), (0, 0, [], False), (0, 0, [], False), (83, 3, ["1"], False)]


def test_licences_and_their_places(spark):
    rows = [(1, "Under the GNU General Public License, version 3. CC-BY 4.0"), (2, None), (3, "submit license"), (4, "MIT License MIT license"),
            (5, "Know the CC BY"), (6, "")]
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(documents(spark, rows)).collect()}
    fields = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert [tuple(found[i][f] for f in fields) for i in range(1, 7)] == [
        (12, 2, 2, 8, ["cc-by", "gpl"]), (0, 0, None, None, []), (2, 0, None, None, []), (4, 2, 0, 2, ["mit"]), (4, 1, 2, 2, ["cc-by"]),
        (0, 0, None, None, [])]
    assert {"gpl-3.0", "cc-by-4.0"} <= set(found[1]["labels"]) and found[1]["score"] == 1 and found[2]["score"] == 0
    starts = [(d["start"], d["end"]) for d in found[1]["detections"]]
    assert len(starts) == len(set(starts))


def test_packing_plans_hold_every_piece_once():
    random_ = np.random.default_rng(2)
    for capacity in (1, 7, 30, 100):
        for most in (1, 5, 1000):
            counts = random_.integers(0, most + 1, capacity + 1)
            counts[0] = 0
            plan = plan_packing(counts, capacity)
            assert all(plan.used.get(n, 0) == counts[n] for n in range(1, capacity + 1))
            total = int(counts @ np.arange(capacity + 1))
            assert -(-total // capacity) <= plan.sequences <= 1.25 * total / capacity + 1


def test_pieces_join_to_the_tokens_of_the_public_tokenizer(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    texts = ["Plain words, 12 of them.", "<|endoftext|> inside", "  spaces\n\n and ünïcödé 漢字 🙂", "", "long " * 3000]
    encoding, reference = load_encoding(ranks), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids
    assert [p["length"] for p in cut(np.zeros(2500, "<u4"), 1024)] == [452, 1024, 1024]
    assert [p["length"] for p in cut(np.zeros(2048, "<u4"), 1024)] == [1024, 1024]
    rows = documents(spark, [*enumerate(texts), (9, None), (9, None)])
    packed = pack(rows, ranks).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.offset == packed.groupby("sequence_id").length.cumsum() - packed.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024 and (packed.doc_id == 9).sum() == 2
    assert pack(rows.limit(0), ranks).count() == 0


@pytest.mark.parametrize("fit,score,label", [(quality.quality_model, quality.quality_score, "quality"),
                                             (toxicity.toxicity_model, toxicity.toxicity_score, "toxic")])
def test_classifiers_hold_on_unseen_documents(spark, data_dir, fit, score, label):
    rows, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.col("doc_id") % 5 == 0
    model = fit(rows, labels, ~unseen)
    judged = rows.where(unseen).join(labels, "doc_id").select(label, score(F.col("text"), model).alias("score")).toPandas()
    assert ((judged.score >= 0.5) == judged[label]).mean() > 0.96
    odd = documents(spark, [(1, None), (2, ""), (3, "a " * 50_000)]).select(score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    untaught = fit(rows.limit(0), labels.limit(0))
    assert rows.limit(3).select(score(F.col("text"), untaught).alias("score")).distinct().collect()[0]["score"] == 0.5


@pytest.mark.parametrize("fit,score,label,share", [(quality.quality_model, quality.quality_score, "quality", 6 / 7),
                                                   (toxicity.toxicity_model, toxicity.toxicity_score, "toxic", 1 / 7)])
def test_a_small_sample_leaves_scores_alike(spark, fit, score, label, share):
    rows = documents(spark, [(i, "the same words every time") for i in range(2_100)])
    labels = rows.select("doc_id", (F.col("doc_id") < 2_100 * share).cast("int").alias(label))
    for per_class in (5_000, 300):
        model = fit(rows, labels, per_class=per_class)
        assert abs(rows.limit(1).select(score(F.col("text"), model)).first()[0] - share) < 0.1


def test_all_documents_stay_without_labels_to_learn_from(spark, tmp_path):
    from corpus_pipeline import good_documents

    docs = documents(spark, [(1, "some words"), (2, None), (3, "other words")])
    for name, labels in (("none", []), ("others", [(8, 1), (9, 0)])):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert good_documents(spark, docs, f"{tmp_path}/{name}").count() == 3


def test_licence_rules_are_valid_expressions():
    from marketlens.llm.licenses import load_rules

    rules = [rule for group in load_rules().values() for rule in group]
    assert len(rules) > 200 and all(re.compile(pattern) and 1 <= priority <= 4 for priority, _, _, pattern in rules)


def examples(expression):
    """Texts that match an expression, one for every choice between its branches."""
    group = re.search(r"\(([^()]*)\)(\??)", expression)
    if not group:
        return {expression}
    branches = group[1].split("|") + [""] * bool(group[2])
    return set().union(*(examples(expression[:group.start()] + branch + expression[group.end():]) for branch in branches))


def test_licence_rules_find_every_branch(spark):
    from marketlens.llm.licenses import load_rules

    rows = []
    for priority, _, label, pattern in itertools.chain(*load_rules().values()):
        plain = pattern.removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])").replace("[cs]", "(c|s)")
        plain = re.sub(r"\[[^]]*\]\{0,\d+\}\??", "", plain)
        plain = re.sub(r"\[(.)[^]]*\](?:\{(\d)[^}]*\}\??|\+)?", lambda some: some[1] * int(some[2] or 1), plain)
        plain = re.sub(r"([a-z0-9 ])\?", r"(\1)?", plain)
        rows += [(text, label, priority) for text in sorted(examples(f"({plain})"))]
    assert all(re.fullmatch("[a-z0-9 ]+", text) for text, _, _ in rows)
    found = find_licenses(spark.createDataFrame(rows, "text string, label string, priority int"))
    hidden = found.where("""NOT exists(licenses.detections, one -> one.start = 0 AND one.end = length(text)
                            AND (one.label = label OR one.priority < priority))""")
    assert [row["text"] for row in hidden.select("text").collect()] == []
