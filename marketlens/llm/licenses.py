"""Licence statements in documents, found by ordered signature rules.

`license_rules.tsv` holds the rules: a priority (1 is strongest), a keyword, a
label and a regular expression over words separated by single spaces. A rule's
expression runs only on texts that contain its keyword. Where detections
overlap, one that lies inside another of a stronger priority, or inside a longer
one of the same priority, is dropped.

Beside the rules, the places of four plain phrases are counted exactly. All of
it is done by Spark's own expressions. Missing and empty texts have no words and
no labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Rules have priorities from 1, the strongest, to this.
PRIORITIES = 4
#: Texts that several keywords have in common.
SHORT = ("cc by", "gpl", "gnu", "creative", "mozilla", "apache", "bsd", "open")


def whole_words(expression: str) -> str:
    return f"(?<![^ ])(?:{expression})(?![^ ])"


def load_rules() -> dict[str, list[tuple[int, str, str, str]]]:
    """Rules by a text that all their matches contain: "licen" where the expression
    needs it, or else the keyword. Most documents have none of these texts."""
    groups: dict[str, list[tuple[int, str, str, str]]] = {}
    for line in files(__package__).joinpath("license_rules.tsv").read_text("utf-8").splitlines():
        priority, keyword, label, pattern = line.split("\t")
        needed = re.sub(r"\([^()]*\)\??", "", re.sub(r"\([^()]*\)\?", "", pattern))
        gate = "licen" if "licen" in needed else next((short for short in SHORT if short in keyword), keyword)
        groups.setdefault(gate, []).append((int(priority), keyword, label, whole_words(pattern)))
    return groups


def word_count(text: Column) -> Column:
    """Words in a text whose words are separated by single spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + 1)


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], chunk: int = 256) -> Column:
    """The state after each item, from ``start`` on.

    Appending to an array copies it, so states are gathered in chunks: the time grows
    with the number of items, not with its square.
    """
    def through(state: Column, some: Column) -> Column:
        return F.aggregate(some, F.array(state), lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item))))

    def all_states(held: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor(F.size(held) / chunk).cast("int"))
        states = F.aggregate(chunks, F.array(F.array(start)), lambda so_far, i: F.concat(
            so_far, F.array(through(F.element_at(F.element_at(so_far, -1), -1), F.slice(held, i * chunk + 1, F.lit(chunk))))))
        # the first state of a chunk is the last of the one before
        return F.flatten(F.transform(states, lambda some: F.slice(some, F.lit(2), F.lit(chunk))))

    # as the one element of an array, the items are computed once, not once for each chunk
    return F.flatten(F.transform(F.array(items), all_states))


def places(text: Column, rule: Column) -> Column:
    """Start and end of each match of a rule, from the lengths of the matches and of the text between them."""
    found, between = F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.split(text, rule["pattern"], -1)
    steps = F.zip_with(found, between, lambda match, gap: F.struct(F.length(match).alias("match"), F.length(gap).alias("gap")))
    ends = running(F.filter(steps, lambda step: step["match"].isNotNull()), F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")),
                   lambda last, step: F.struct((last["end"] + step["gap"]).alias("start"), (last["end"] + step["gap"] + step["match"]).alias("end")))
    return F.transform(ends, lambda place: F.struct(place["start"].alias("start"), place["end"].alias("end"),
                                                    rule["priority"].alias("priority"), rule["label"].alias("label")))


def by_place(detections: Column) -> Column:
    """Detections by start; of those with one start, the longest and then the strongest come first."""
    keyed = F.transform(detections, lambda one: F.struct(one["start"].alias("start"), (-one["end"]).alias("back"), one["priority"].alias("priority"), one["label"].alias("label")))
    return F.transform(F.array_sort(keyed), lambda one: F.struct(one["start"].alias("start"), (-one["back"]).alias("end"), one["priority"].alias("priority"), one["label"].alias("label")))


def strongest_kept(detections: Column) -> Column:
    """Detections, by place, without those that lie inside a stronger one or inside a longer one of their own priority.

    Whatever holds a detection starts no later. So it is enough to remember, for each
    priority, how far detections have reached and where the first to reach it started.
    """
    def step(state: Column, one: Column) -> Column:
        own = F.element_at(state["reach"], one["priority"])
        stronger = F.exists(F.slice(state["reach"], F.lit(1), one["priority"] - 1), lambda other: other["end"] >= one["end"])
        longer = (own["end"] > one["end"]) | ((own["end"] == one["end"]) & (own["start"] < one["start"]))
        reach = F.transform(state["reach"], lambda other, i: F.when(
            (i + 1 == one["priority"]) & (one["end"] > other["end"]), F.struct(one["end"].alias("end"), one["start"].alias("start"))).otherwise(other))
        return F.struct(reach.alias("reach"), (~stronger & ~longer).alias("kept"))

    nowhere = F.struct(F.lit(-1).alias("end"), F.lit(-1).alias("start"))
    states = running(detections, F.struct(F.array_repeat(nowhere, PRIORITIES).alias("reach"), F.lit(True).alias("kept")), step)
    marked = F.zip_with(detections, states, lambda one, state: F.struct(one.alias("one"), state["kept"].alias("kept")))
    return F.transform(F.filter(marked, lambda pair: pair["kept"]), lambda pair: pair["one"])


def find_licenses(documents: DataFrame, name: str = "licenses") -> DataFrame:
    """Documents with a struct column of word and phrase counts, labels and a score.

    The score is that of the strongest detection left: 1 for a licence's own
    wording, then 0.75, 0.5 and 0.25, and 0 without any.
    """
    table = F.array(*[F.struct(F.lit(gate).alias("gate"), F.array(*[
        F.struct(F.lit(priority).alias("priority"), F.lit(keyword).alias("keyword"), F.lit(label).alias("label"),
                 F.lit(pattern).alias("pattern")) for priority, keyword, label, pattern in rules]).alias("rules"))
        for gate, rules in load_rules().items()])
    words = F.translate(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN, " ")), UPPER, LOWER)
    documents = documents.withColumn(name, F.struct(words.alias("text")))
    text = F.col(f"{name}.text")

    phrases = F.lit(whole_words("|".join(PHRASES)))
    likely = F.lit(False)
    for keyword in ("licen", *PHRASES):
        likely = likely | F.contains(text, F.lit(keyword))
    nothing = F.array().cast("array<string>")
    documents = documents.withColumn(name, F.struct(
        text.alias("text"), word_count(text).cast("long").alias("n_words"),
        F.when(likely, F.regexp_extract_all(text, phrases, F.lit(0))).otherwise(nothing).alias("found"),
        F.when(likely, F.split(text, phrases, -1)).otherwise(nothing).alias("between"),
        by_place(F.flatten(F.transform(
            F.filter(F.flatten(F.transform(F.filter(table, lambda group: F.contains(text, group["gate"])),
                                           lambda group: group["rules"])), lambda rule: F.contains(text, rule["keyword"]) & F.regexp_like(text, rule["pattern"])),
            lambda rule: places(text, rule)))).alias("detections")))

    found, between, detections = F.col(f"{name}.found"), F.col(f"{name}.between"), F.col(f"{name}.detections")
    documents = documents.withColumn(name, F.struct(
        F.col(f"{name}.n_words"), found.alias("found"), between.alias("between"),
        strongest_kept(detections).alias("detections")))
    labels = F.map_from_arrays(F.array(*map(F.lit, PHRASES)), F.array(*map(F.lit, PHRASES.values())))
    base = F.array_distinct(F.transform(found, lambda phrase: F.element_at(labels, phrase)))
    strongest = F.array_min(F.transform(detections, lambda one: one["priority"]))
    return documents.withColumn(name, F.struct(
        F.col(f"{name}.n_words"), F.size(found).cast("long").alias("n_base"),
        F.when(F.size(found) > 0, word_count(F.get(between, F.lit(0))).cast("long")).alias("first_word"),
        F.when(F.size(found) > 0, F.col(f"{name}.n_words") - word_count(F.element_at(between, -1))
               - word_count(F.element_at(found, -1))).cast("long").alias("last_word"),
        F.array_sort(base).alias("base_labels"),
        F.array_sort(F.array_union(base, F.transform(detections, lambda one: one["label"]))).alias("labels"),
        F.coalesce((PRIORITIES + 1 - strongest) / PRIORITIES, F.lit(0.0)).alias("score"), detections.alias("detections")))
