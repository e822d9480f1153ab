"""Texts of unusual shape tokenise like the tokenizer of the same vocabulary."""

import os

import pytest

from marketlens.llm.packing import pack, token_ids

BLANKS = {"blanks": " " * 1_000_000, "before a word": "one" + " " * 1_000_000 + "two", "breaks before a word": "one." + "\n" * 300_000 + "two",
          "mixed": "a 　" + " \n\t" * 100_000 + " " * 20_000 + "b" + " " * 9_999 + "c", "letters": "ab" * 300_000, "signs": "-=" * 300_000}


@pytest.mark.parametrize("name", BLANKS)
def test_very_long_runs(name):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(BLANKS[name], add_special_tokens=False).ids
    assert token_ids(BLANKS[name], f"{folder}/byte_bpe_50k.tiktoken").tolist() == expected


def test_a_million_blanks_are_packed(spark):
    rows = spark.createDataFrame([(1, " " * 1_000_000), (2, "a word")], "doc_id long, text string")
    found = pack(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, found))[1] == 1_000_001
