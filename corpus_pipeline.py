"""Pipeline from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables, and returns documents of the same columns; the last one
returns the places of their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.decontaminate import find_passages
from starweave.llm.language_id import identify_languages
from starweave.llm.ngram_join import near_duplicates
from starweave.llm.packing import pack, tokenize
from starweave.llm.suffix_dedup import remove_repeats
from starweave.operators.stage import materialize
from starweave.sources.files import read_table


#: Share of a document's words that its language must have.
LEAST_SHARE = 0.5
#: Bytes that a word counts for at least in a repeated passage: more than 50 words are 400 bytes.
WORD_BYTES = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one language has at least half of the words.

    Word by word labels tell it, so texts thrown together from several languages
    go, as do those without a letter.  If no document has a usable label, no
    language is known, and every text with letters stays.
    """
    found = identify_languages(docs, docs.where("lang is not null"))
    is_unknown = F.col("detected.language") == "und"
    kept = F.when(is_unknown, F.col("text").rlike(r"\p{L}")).otherwise(F.col("detected.score") >= LEAST_SHARE)
    return found.where(kept).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share three quarters of their word shingles, keep the one with the smallest id.

    Ids may repeat or be null, so rows are told apart by a number of their own;
    it decides between equal ids, and a null id comes last.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), "text"), "place")
    first = groups.where("place = component_id").select(F.col("place.row").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words, or 400 bytes, that occur elsewhere; drop documents of which nothing is left.

    Bytes of a character that a cut has split are dropped too.  Documents with a
    passage of a benchmark item stay whole: a cut could hide the leak and leave
    its answer, and the next stage drops them.
    """
    leaks = find_passages(docs.select("text"), read_table(spark, sf_dir, "benchmark")).where(F.size("passages.spans") > 0)
    leaks = materialize(leaks.select(F.xxhash64("text").alias("_print")).distinct(), "leaking-texts")
    found = remove_repeats(docs, word_bytes=WORD_BYTES).withColumn("_print", F.xxhash64("text"))
    found = found.join(leaks.withColumn("_leaks", F.lit(True)), "_print", "left")
    is_cut = (F.col("unique.n_removed") > 0) & F.col("_leaks").isNull()
    # Bytes that are no whole character become U+FFFD; texts that lost nothing stay as they are.
    rest = F.regexp_replace(F.make_valid_utf8(F.col("unique.kept").cast("string")), "\ufffd", "")
    text = F.when(is_cut, rest).otherwise(F.col("text"))
    cut = found.withColumn("text", text).where(~is_cut | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages.spans") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their places in sequences of 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(tokenize(docs.select("doc_id", "text"), ranks))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated-passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
