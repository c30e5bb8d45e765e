"""Learned operators by held-out accuracy, packing by an exact round trip, URLs by their rules."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product
from math import exp, isclose, log, log10

import numpy as np
import pytest

from starweave.llm.crf import marginals
from starweave.llm.labelled import with_labels
from starweave.llm.language_id import identify_languages
from starweave.llm.lattice import BYTES, Lattice
from starweave.llm.line_quality import score_quality
from starweave.llm.packing import pack, tokenize
from starweave.llm.text_likelihood import score_texts
from starweave.llm.toxicity import detect_toxicity
from starweave.llm.url_filter import filter_urls
from starweave.sources.files import read_table
from tests.conftest import tables
from tests.llm.brute import made_texts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")


def test_chain_marginals_sum_over_all_paths():
    rng = np.random.default_rng(2)
    scores, steps = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    chance, _ = marginals(scores, np.array([4, 4, 5]), steps)
    weights = {p: exp(sum(scores[i, y] for i, y in enumerate(p)) + sum(steps[a, b] for a, b in zip(p, p[1:]))) for p in product(range(3), repeat=4)}
    expected = [[sum(w for p, w in weights.items() if p[i] == y) / sum(weights.values()) for y in range(3)] for i in range(4)]
    assert np.allclose(chance[:4], expected)


def test_lattice_sums_over_all_segmentations():
    scores = {p: log(w) for p, w in {"▁": .1, "▁a": .2, "a": .1, "b": .1, "ab": .2, "bab": .05}.items()} | {b: log(1e-4) for b in BYTES}
    ways = lambda text: 1.0 if not text else sum(exp(s) * ways(text[len(p):]) for p, s in scores.items() if text.startswith(p) and p[0] != "<")
    assert isclose(exp(Lattice(scores).score("abab")), ways("▁abab"))
    assert isclose(Lattice(scores).score("é"), log(.1) + 2 * log(1e-4))
    assert isclose(Lattice(scores).score("é" * 300), log(.1) + 600 * log(1e-4))


def test_expected_pieces_cover_every_character():
    scores = {p: log(w) for p, w in {"▁": .1, "▁a": .2, "a": .1, "b": .1, "ab": .2, "bab": .05}.items()} | {b: log(1e-4) for b in BYTES}
    found = defaultdict(float)
    Lattice(scores).expect("b", found)
    assert found == pytest.approx({"▁": 1, "b": 1})
    found.clear()
    Lattice(scores).expect("a", found)
    assert found == pytest.approx({"▁": 1 / 21, "a": 1 / 21, "▁a": 20 / 21})
    found.clear()
    Lattice(scores).expect("abé" * 200, found)
    assert isclose(sum(n * len(p) for p, n in found.items() if p[0] != "<"), 401) and isclose(found["<0xC3>"], 200)


def test_labels_are_predicted_on_unseen_documents(spark):
    docs, labels = read_table(spark, tables(), "documents"), read_table(spark, tables(), "labels")
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "123 !")], "doc_id bigint, text string")
    seen, unseen = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0")
    found = identify_languages(unseen, seen).select("lang", "detected.language").collect()
    assert sum(a == b for a, b in found) > 0.97 * len(found)
    assert {r[0] for r in identify_languages(odd, seen).select("detected.language").collect()} == {"und"}
    marked = seen.join(labels, "doc_id")
    scored = score_quality(unseen.join(labels, "doc_id"), marked).select("quality", "quality_of_lines.score").collect()
    assert sum((s >= 0.5) == y for y, s in scored) > 0.95 * len(scored)
    toxic = detect_toxicity(unseen.join(labels, "doc_id"), marked.selectExpr("text", "1 - quality AS poor", "toxic"), ["poor", "toxic"])
    pairs = toxic.selectExpr("toxic AS y", "toxicity.toxic AS s").collect()
    assert sum((s >= 0.5) == y for y, s in pairs) > 0.9 * len(pairs)
    for scored in (score_quality(odd, marked), detect_toxicity(odd, marked, ["toxic"])):
        assert scored.count() == 3


@needs_vocabulary
def test_packing_keeps_every_token_once(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = pack(tokenize(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), capacity=128), capacity=128).collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    whole, places = {}, {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(whole.setdefault(row.doc_id, []))
        whole[row.doc_id] += np.frombuffer(row.ids, np.uint32).tolist()
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert whole == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 128


@needs_vocabulary
def test_likelihood_counts_and_base_scores(spark):
    docs = spark.createDataFrame([(1, "A b b"), (2, None), (3, "b c é")], "doc_id bigint, text string")
    rows = score_texts(docs, docs.where("doc_id < 3"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"), head_words=1).select("doc_id", "likelihood.*").collect()
    found = {r.doc_id: r for r in rows}
    # Five training tokens: a, b, b and two ends; three distinct ones.
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 2, 3)] == [(4, 4, 5), (1, 1, 5), (4, 2, 5)]
    assert isclose(found[3].base_score, log10(3 / 9) + 2 * log10(1 / 9) + log10(3 / 9))
    assert all(r.score < 0 for r in rows)


@needs_vocabulary
def test_likelihood_of_new_words_follows_the_training_words(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    new = spark.createDataFrame([("zugzuq",)], "text string")
    score = lambda words: score_texts(new, spark.createDataFrame([(w,) for w in words], "text string"), model).first().likelihood.score
    alike, other = [f"zu{a}zu{b}" for a in "gqxy" for b in "gxyk"], [f"th{a}th{b}" for a in "eaio" for b in "eaio"]
    assert score(alike) > score(other) + 0.5


def test_url_rules_come_first(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "net/es/": "block"}
    urls = ["http://BAD.com/x/1", "https://a.bad.com/x/?q=1", "http://notbad.com/x/1", "http://a.net/es/", "http://a.net/de/", "http://bad.com", "no scheme", None, ""]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 3)], "page_id bigint, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(9)] == ["bad.com/x/", "bad.com/x/", "com/", "net/es/", None, None, None, None, None]
    assert (found[0].host, found[0].path, found[7].host, found[5].path) == ("bad.com", "/x/1", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"} and found[0].verdict == "block" and found[2].verdict == "allow"
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_labels_meet_their_texts_within_the_bound(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, 1)] * 50 + [(None, 1)], "doc_id long, good int")
    assert sorted(r.doc_id for r in with_labels(docs, labels).collect()) == list(range(300))
    assert 50 < with_labels(docs, labels, most=100).count() < 150
