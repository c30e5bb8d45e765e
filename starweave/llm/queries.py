"""Training-data jobs over whole tables: each takes a session and a tables folder.

A job applies one operator of this package with production settings and turns
what it returns into compact columns: counts, flags, scores and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import text_digest
from starweave.llm.decontaminate import find_passages
from starweave.llm.labelled import with_labels
from starweave.llm.language_id import identify_languages
from starweave.llm.line_quality import score_quality
from starweave.llm.ngram_join import near_duplicates
from starweave.llm.packing import pack, tokenize
from starweave.llm.phrases import mine_phrases
from starweave.llm.quality_rules import apply_quality_rules
from starweave.llm.sharding import assign_shards
from starweave.llm.suffix_dedup import remove_repeats
from starweave.llm.text_likelihood import score_texts
from starweave.llm.toxicity import detect_toxicity
from starweave.llm.url_filter import filter_urls
from starweave.sources.files import read_table


def fold(of: int) -> Column:
    """A document's fold by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that lie inside benchmark passages, and the items they come from."""
    found = find_passages(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read_table(spark, base, "documents")
    labelled = docs.where((fold(4) != 2) & F.col("lang").isNotNull())
    found = identify_languages(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"),
                        F.col("detected.language").alias("lang_pred"), F.col("detected.score").alias("score"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probabilities of poor and of toxic content for every document.

    The chain first predicts whether annotators found a text poor, then whether
    they found it toxic.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels")
    labelled = with_labels(docs, labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic"))
    found = detect_toxicity(docs, labelled, ["poor", "toxic"])
    return found.select("doc_id", F.col("toxicity.poor").alias("poor_score"), F.col("toxicity.toxic").alias("score"),
                        (F.col("toxicity.toxic") >= 0.5).alias("toxic"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document from its lines, learned from two of three folds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labelled = with_labels(docs, read_table(spark, base, "labels").where(fold(3) != 1).select("doc_id", "quality"))
    score = F.col("quality_of_lines.score")
    return score_quality(docs, labelled).select(
        "doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document's tokens in sequences of at most 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenize(read_table(spark, base, "documents").select("doc_id", "text"), ranks, keep_ids=False)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "block_score")


def rule_based_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and whether it meets the rules of its language and source."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of every document among texts that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, base, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document that lie in long passages found elsewhere, and a digest of the rest."""
    found = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "unique.n_bytes", "unique.n_removed", "unique.n_spans",
                        F.sha2("unique.kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document, learned from six of seven folds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs, docs.where(fold(7) != 2), pieces).select("doc_id", (fold(7) == 2).alias("held_out"), "likelihood.*")


def frequent_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest collocations of two or three words in every language."""
    return mine_phrases(read_table(spark, base, "documents").select("text", "lang"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards with equal numbers of documents; equal texts share a shard as far as it can hold them."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), text_digest().alias("digest"))
    return assign_shards(docs, ["digest"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
