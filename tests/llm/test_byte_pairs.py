"""Byte-pair encoding against the tokenizers library, and the round trip back to text."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import byte_pairs
from ledgerlake.llm.byte_pairs import BytePairs, token_ids, token_text, tokens_and_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    """Random texts with repeated characters, odd white space, new letters and special tokens."""
    chance = random.Random(1)
    letters = "aaaabbn  \n\t'stre0129.,é😀\x00\x1c 中ß²_-=\U00011de0Ᲊ՘"
    made = ["".join(chance.choice(letters) for _ in range(chance.randrange(40))) for _ in range(3000)]
    made += [chance.choice("a= -.n0") * chance.randrange(400) + text for text in made[:200]]
    return [*made, "", "<|endoftext|>", "x<|endoftext|><|endoftext|> y<|endoftext", "the cat " * 50_000]


def test_ids_and_texts_match_the_library(definition, texts, monkeypatch):
    library, own = Tokenizer.from_file(PATH), BytePairs(definition)
    want = [encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)]
    for held, remembered, piece in ((1 << 17, 1 << 19, 1 << 20), (10, 5, 9)):
        monkeypatch.setattr(byte_pairs, "_HELD", held)
        monkeypatch.setattr(byte_pairs, "_REMEMBERED", remembered)
        monkeypatch.setattr(byte_pairs, "_PIECE", piece)
        some = texts if held > 10 else texts[:-1]
        ids, sizes = own.encode(some)
        found = np.split(ids, np.cumsum(sizes)[:-1])
        assert [row.tolist() for row in found] == want[: len(some)]
    assert [own.decode(np.array(row)) for row in want] == [library.decode(row, skip_special_tokens=False) for row in want]


def test_columns_and_nulls(spark, definition):
    tokenizer = BytePairs(definition)
    docs = spark.createDataFrame([(1, "Straße, 中文"), (2, None), (3, ""), (4, "a<|endoftext|>")], "n int, text string")
    ids = docs.select("n", token_ids(tokenizer, F.col("text")).alias("ids"), tokens_and_text(tokenizer, F.col("text")).alias("both"))
    rows = ids.select("*", token_text(tokenizer, F.col("ids")).alias("back")).orderBy("n").collect()
    assert [row["back"] for row in rows] == ["Straße, 中文", "", "", "a<|endoftext|>"]
    assert all(row["both"]["ids"] == row["ids"] and row["both"]["text"] == row["back"] for row in rows)
    assert rows[1]["ids"] == [] and rows[3]["ids"][-1] == tokenizer.special["<|endoftext|>"]


def test_other_tokenizers_are_refused(definition):
    changed = json.loads(definition)
    changed["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        BytePairs(json.dumps(changed))
