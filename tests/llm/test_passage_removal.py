"""Removal of benchmark passages against a plain version, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from marketlens.llm.decontaminate import remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(word):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), word)


def plainly(text, items, width, one_in, longest):
    places = [match.span() for match in WORD.finditer(text or "")]
    words = [lower(text[a:b]) for a, b in places]
    hit = [False] * len(words)
    for item in items:
        held = [lower(word) for word in WORD.findall(item or "")]
        size = min(width, len(held))
        for i in range(len(held) - size + 1) if held else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == held[i:i + size]:
                    hit[j:j + size] = [True] * size
    every = any(hit) and one_in * sum(hit) >= len(words)
    runs = [match.span() for match in re.finditer("1+", "".join("01"[h] for h in hit))]
    gone = [(a, b) for a, b in runs if every or b - a > longest]
    if not gone:
        return text
    edges = [0, *(edge for a, b in gone for edge in (places[a][0], places[b - 1][1])), len(text)]
    return " ".join(part for part in (text[a:b].strip() for a, b in zip(edges[::2], edges[1::2])) if part)


def test_long_passages_and_those_that_fill_a_document_go(spark):
    pick = random.Random(2)
    words = lambda n: " ".join(pick.choice(["Ab", "cé", "d", "eF", "g-h", "i."]) + str(pick.randrange(300)) for _ in range(n))
    items = [words(40), words(8), words(5), None, "", "?!"]
    texts = [None, "", "...", items[0], f"{words(30)} {items[1].upper()}, {words(9)}", f"{words(900)}\n({items[2]}) {words(50)}",
             f"{words(900)} {items[0]}; {words(100)} {items[2]}", f"{items[0]} {items[0]} {words(2000)}", words(100)]
    rows = spark.createDataFrame([(i, text, 3, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans int, start string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    left = remove_passages(rows, benchmark, longest=20)
    assert left.columns == rows.columns
    want = [plainly(text, items, 13, 20, 20) for text in texts]
    assert [row["text"] for row in left.orderBy("doc_id").collect()] == want
    assert want[5] == texts[5] and want[6] != texts[6] and items[2] in want[6]
    assert remove_passages(rows.limit(0), benchmark).count() == 0
    assert remove_passages(rows, benchmark.limit(0)).where(F.col("doc_id") == 3).first()["text"] == items[0]
