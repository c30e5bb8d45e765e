"""Collocations against a plain count, on made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starweave.llm import phrases
from starweave.llm.phrases import mine_phrases
from tests.llm.brute import phrases as plain

KIND = "text string, lang string"


def made_rows():
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices(["New", "new", "york", "Ära", "in", "the", "Of"], k=1)[0] + rng.choice([" ", " ", " ", "\t", ", ", "\n", ". ", "  "]) for _ in range(n))
    rows = [(text(rng.randint(1, 90)), rng.choice(["en", "de", None, "und"])) for _ in range(60)]
    return [*rows, rows[0], rows[0], (None, "en"), ("", None), (" \t", "fr"), ("x " * 300, "en"), ("a.b,c;d:e!f?g\x0bh\x0ci\rj", "en")]


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 7)])
def test_phrases_match_a_plain_count(spark, min_count, top):
    rows = made_rows()
    docs = spark.createDataFrame(rows, KIND).withColumns({"id": F.lit("x"), "n": F.lit(1), "language": F.lit(None).cast("string")})
    found = [tuple(r) for r in mine_phrases(docs, min_count=min_count, top=top).collect()]
    assert sorted(found) == sorted(plain(rows, min_count, top=top)) and found


def test_stripes_of_frequent_words_are_split(spark, monkeypatch):
    rows = made_rows()
    monkeypatch.setattr(phrases, "GROUP_BITS", 3)
    monkeypatch.setattr(phrases, "HELD", 500)
    found = [tuple(r) for r in mine_phrases(spark.createDataFrame(rows, KIND)).collect()]
    assert sorted(found) == sorted(plain(rows, 10))


def test_scores_beyond_64_bits_are_exact(spark):
    counts = spark.range(1).select(F.lit(3_000_000_019).alias("a"), F.lit(4_000_000_007).alias("l"), F.lit(5_000_000_029).alias("r"))
    found = counts.select(phrases._score(F.col("a"), F.col("l"), F.col("r"), 1).alias("cut")).first().cut.score
    assert found == 1_000_000 * 3_000_000_019 ** 2 // (4_000_000_007 * 5_000_000_029)


def test_a_long_text_and_an_empty_table(spark):
    rows = [("one two three four. " * 60_000, "en")]
    found = [tuple(r) for r in mine_phrases(spark.createDataFrame(rows, KIND)).collect()]
    assert found == [("en", 1, "one two three", 60_000, 60_000, 60_000, 240_000, 1_000_000),
                     ("en", 2, "two three four", 60_000, 60_000, 60_000, 240_000, 1_000_000)]
    assert mine_phrases(spark.createDataFrame([], KIND)).count() == 0
