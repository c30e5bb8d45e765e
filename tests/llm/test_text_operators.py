"""Operators on whole texts against plain Python versions, on rows with nulls, copies and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import ngram_join
from starweave.llm.decontaminate import find_passages
from starweave.llm.ngram_join import near_duplicates, similar_pairs
from starweave.llm.quality_rules import apply_quality_rules, measure_texts
from starweave.llm.suffix_dedup import remove_repeats
from starweave.llm.suffixes import suffix_array
from tests.llm.brute import SPACED, benchmark_hits, made_texts, near_duplicate_roots, without_repeats


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Ids and texts, with extra columns whose names operators use themselves."""
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    return frame.withColumns({"key": F.lit("k"), "row": F.lit(None).cast("string"), "passages": F.lit(1), "size": F.lit(2), "_row": F.lit(3)})


def test_suffixes_are_sorted():
    for text in (b"", b"a", b"aaaa", b"banana bandana", bytes(np.random.default_rng(1).integers(97, 100, 500, np.uint8))):
        order = suffix_array(np.frombuffer(text, np.uint8), 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most_bytes", [1 << 20, 1000, 1])
def test_repeated_passages_are_removed(docs, rows, most_bytes):
    """Also when anchors are split because one suffix array may not take all that surrounds them."""
    found = {r.doc_id: r.unique for r in remove_repeats(docs, length=60, most_bytes=most_bytes).collect()}
    expected = without_repeats([t for _, t in rows], 60)
    assert {i: bytes(u.kept) for i, u in found.items()} == dict(enumerate(expected))
    assert all(u.n_bytes - u.n_removed == len(u.kept) for u in found.values())


def test_near_duplicates_share_a_component(docs, rows):
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(near_duplicate_roots([t for _, t in rows])))


def test_similar_texts_are_found_whatever_the_order_of_ngrams(docs, rows, monkeypatch):
    """Many near copies share frequent n-grams; a sketch too small for its texts can't tell which are frequent."""
    monkeypatch.setattr(ngram_join, "PAIRWISE", 3)
    monkeypatch.setattr(ngram_join, "_levels", lambda scanned: np.zeros(ngram_join.COUNTERS, np.uint8))
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(near_duplicate_roots([t for _, t in rows])))


@pytest.mark.parametrize("shared, connected", [(1, 0), (2, 0), (25, 40)])
def test_a_common_phrase_does_not_make_texts_candidates(spark, shared, connected):
    """Forty texts of 100 n-grams have the same ``shared`` n-grams in their prefixes."""
    rows = [(token, key, place + (100 << 32)) for key in range(40) for place, token in enumerate(range(shared))]
    edges = ngram_join._candidates(spark.createDataFrame(rows, "token long, key long, at long"), 75).where("a <> b").collect()
    assert len({end for edge in edges for end in edge}) == connected


@pytest.mark.parametrize("blocks", [1, 2])
@pytest.mark.parametrize("seed", range(20))
def test_links_connect_all_similar_sets(seed, blocks):
    rng = np.random.default_rng(seed)
    bases = [rng.choice(60, 25, replace=False) for _ in range(3)]
    sets = [np.unique(np.append(base[rng.random(25) < 0.9], rng.choice(60, 2))).astype(np.uint64) for base in bases for _ in range(12)]
    block = rng.integers(0, blocks, len(sets))

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    every = [(i, j) for i in range(len(sets)) for j in range(i) if blocks == 1 or block[i] != block[j]]
    alike = [(i, j) for i, j in every if 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))]
    assert alike and groups(similar_pairs(np.arange(len(sets)), sets, block)) == groups(alike)


def test_rows_are_linked_by_their_own_text_whatever_their_ids(spark):
    words = [f"word{i}" for i in range(200)]
    first, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    rows = [(None, first), (None, near), (None, near), (7, other), (7, first + " end"), (7, other), (3, other + " end"), (9, "alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [
        (0, 195, 7), (0, 195, 7), (0, 196, 7), (3, 197, 3), (7, 196, 3), (7, 196, 3), (7, 197, 7), (9, 1, 9)]


def test_benchmark_passages_are_found(spark, docs, rows):
    words = rows[3][1].split(" ")
    items = [("b", " ".join(words[:14]).upper()), ("a", "One, two; three!"), ("none", None), ("blank", " .,"), ("c", rows[5][1][-90:])]
    found = find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    for row in found.collect():
        got = row.passages
        assert (got.n_words, sum(s.end - s.start for s in got.spans), list(got["items"])) == benchmark_hits(row.text, items), row.doc_id


def test_text_measures_match_counts(docs, rows):
    for row in measure_texts(docs).collect():
        text = rows[row.doc_id][1] or ""
        words = SPACED.findall(text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)), row.doc_id


def test_quality_limits_follow_the_group(spark):
    # Made-up groups: marks are usual in one source and unheard of in the other.
    text = lambda i: "\n".join(" ".join(f"w{i}x{k}" for k in range(line, line + 10)) for line in range(0, 100, 10))
    rows = [(i, text(i) + (" | | | |" * 8 if i % 2 or i == 0 else ""), "en", f"s{i % 2}") for i in range(300)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not found[0].kept and "symbols" in found[0].broken
    assert all(r.kept for i, r in found.items() if i)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicates(none), remove_repeats(none), find_passages(none, items), apply_quality_rules(none)):
        assert result.count() == 0
