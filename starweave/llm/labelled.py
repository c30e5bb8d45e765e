"""Bounded samples of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Text characters that a classifier is fitted on at most.
SAMPLE_CHARS = 12_000_000
#: Labels that are sent to every task to find their texts, about.
SAMPLE_LABELS = 1 << 17


def within_share(key: Column, part: int, whole: int) -> Column:
    """Whether a 64-bit hash lies in the lowest ``part`` of ``whole``; no share is too small to be told from 0."""
    return key <= F.lit(min((1 << 63) - 1, (part << 64) // whole - (1 << 63)))


def with_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = SAMPLE_LABELS) -> DataFrame:
    """``docs`` joined to the labels of the same ``key``.

    Equal labels count once.  Beyond ``most`` of them a share is chosen by a
    hash of the whole row.  So they always fit every task, and no text is moved.
    """
    labels = labels.distinct()
    count = labels.count()
    if count > most:
        labels = labels.where(within_share(F.xxhash64(*labels.columns), most, count))
    return docs.join(F.broadcast(labels), key)


def labelled_sample(rows: DataFrame, text: str = "text", label: str = "label",
                    most_chars: int = SAMPLE_CHARS) -> list[tuple[str, object]]:
    """Whole (text, label) pairs, chosen by a hash of the text, of about ``most_chars`` in all.

    Every row is taken while they fit.  A text longer than a hundredth of the
    bound is left out, so a single document can't exceed it.  The choice
    depends on texts alone: a rerun takes the same ones.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text is not null and label is not null").where(F.length("text") <= most_chars // 100)
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if total > most_chars:
        rows = rows.where(within_share(F.xxhash64("text"), most_chars, total))
    return sorted((r[0], r[1]) for r in rows.collect())


def sample_of_each_label(rows: DataFrame, text: str = "text", label: str = "label",
                         most_chars: int = SAMPLE_CHARS) -> list[tuple[str, object]]:
    """Distinct (text, label) pairs of about ``most_chars`` in all, of which every label has its share.

    Labels with few texts keep them all and leave the rest of their share to
    the others.  A label's texts are chosen by their hashes, at least one each.
    A text longer than a hundredth of the bound is left out.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text is not null and label is not null").where(F.length("text") <= most_chars // 100)
    place = F.xxhash64("text")
    sizes = rows.groupBy("label", place.alias("place")).agg(F.first(F.length("text")).alias("chars"))
    totals = sizes.groupBy("label").agg(F.sum("chars").alias("chars"), F.min("place").alias("first")).orderBy("chars", "label").collect()
    last, left = [], most_chars
    for done, (name, chars, first) in enumerate(totals):
        own = min(chars, left // (len(totals) - done))
        left -= own
        # Hashes are spread evenly over all 64-bit numbers.
        last.append((name, max(first, (own << 64) // max(chars, 1) - (1 << 63) - 1) if own < chars else (1 << 63) - 1))
    limits = rows.sparkSession.createDataFrame(last, StructType([rows.schema["label"], StructField("last", LongType())]))
    chosen = rows.join(F.broadcast(limits), "label").where(place <= F.col("last")).select("text", "label").distinct()
    return sorted((r[0], r[1]) for r in chosen.collect())
