"""Training samples have texts of every label and each text once.  All texts are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starweave.llm.labelled import sample_of_each_label, within_share


def test_every_label_has_its_share(spark):
    text = lambda label, i: f"{label} {i:04} ".ljust(50, ".")
    rows = [(text("en", i), "en") for i in range(3000)] + [(text("fr", i), "fr") for i in range(900)] + [(text("is", i), "is") for i in range(3)]
    copies = [(text("en", i), "en") for i in range(20)] * 200
    docs = spark.createDataFrame(rows + copies + [(None, "en"), ("none", None)], "text string, label string")
    found = sample_of_each_label(docs, most_chars=20_000)
    counts = Counter(label for _, label in found)
    assert len(set(found)) == len(found) and set(found) <= set(rows)
    assert counts["is"] == 3 and 140 < counts["en"] < 260 and 140 < counts["fr"] < 260
    assert sorted(rows) == sample_of_each_label(docs, most_chars=1_000_000)
    assert {label for _, label in sample_of_each_label(docs, most_chars=5_000)} == {"en", "fr", "is"}
    assert sample_of_each_label(docs.limit(0)) == []


def test_the_smallest_share_is_not_nothing(spark):
    keys = spark.sql("SELECT explode(array(-9223372036854775808L, -9223372036854775000L, 0L, 9223372036854775807L)) AS k")
    many = lambda part, whole: keys.where(within_share(F.col("k"), part, whole)).count()
    assert (many(1, 1 << 60), many(1, 1 << 40), many(51, 100), many(5, 5), many(9, 5)) == (1, 2, 3, 4, 4)
