"""Spelling variants against trying all edits, on made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starweave.llm.spelling import count_words, edited_once, group_variants
from tests.llm.brute import variants


@pytest.mark.parametrize("tile", [4096, 5])
def test_variants_match_all_edits(spark, tile):
    """A small ``tile`` deals every block in several parts."""
    rng = random.Random(3)
    counts = {"".join(rng.choices("abcé", k=rng.randint(5, 7))): rng.choice([3, 4, 6, 12, 12, 50, 200]) for _ in range(700)}
    counts |= {"a" * 3000: 9, "a" * 3001: 3, "a" * 2999 + "b": 20}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit(1))
    found = [tuple(r) for r in group_variants(words, tile=tile).collect()]
    assert len(found) == len(counts) and set(found) == variants(counts)


def test_one_edit():
    assert edited_once("abcde", "abde") and edited_once("abde", "abcde") and edited_once("abcde", "abxde") and edited_once("", "a")
    assert not edited_once("abcde", "abcde") and not edited_once("abcde", "abedc") and not edited_once("abcde", "acbde") and not edited_once("a", "abc")


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRAßE straße", "ÉTUDE étude Étude, étude;étude", None, "", "word1word Ωword_word", "long " * 300_000 + "words-words-words"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    found = {tuple(r) for r in count_words(docs, min_length=4).collect()}
    # "ÉTUDE" counts as "Étude", since only A-Z are lower-cased.
    assert found == {("straße", 3), ("étude", 3), ("word", 4), ("long", 300_000), ("words", 3)}
    assert count_words(docs.limit(0)).count() == 0
    assert group_variants(count_words(docs.limit(0))).count() == 0
