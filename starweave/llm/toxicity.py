"""Toxicity by a chain of classifiers, one per category.

Each category has a linear model over the telling words and word beginnings
that a text contains, plus the probabilities of all earlier categories.  Those
inputs are predicted out of fold while fitting, so a later model learns how
far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import append_struct, text_blocks, texts
from starweave.llm.hashing import SpanHash, word_spans
from starweave.llm.labelled import SAMPLE_CHARS, labelled_sample
from starweave.llm.language_id import _GAP

TABLE = 1 << 22
#: Word beginnings in bytes; 64 stands for the whole word.
BEGINNINGS = (4, 5, 6, 64)
TELLING, FOLDS = 600, 4


def contained(array: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; ``slots`` maps features to chosen ones or -1."""
    found = [*_blocks(array, slots)]
    pairs = np.concatenate(found) if found else np.zeros(0, np.int64)
    return pairs // TABLE, pairs % TABLE


def _blocks(array: pa.Array, slots: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The pairs of each block of whole texts, as text * TABLE + feature in order."""
    for first, _, data, offsets in text_blocks(array):
        found = []
        starts, ends, places = word_spans(data, offsets, _GAP)
        hashed, text = SpanHash(data), np.repeat(np.arange(len(places) - 1) + first, np.diff(places))
        for k, most in enumerate(BEGINNINGS):
            long = ends - starts >= most if most < 64 else np.ones(len(starts), bool)
            feature = ((hashed(starts[long], np.minimum(starts[long] + most, ends[long])) + np.uint64(k))
                       % np.uint64(TABLE)).astype(np.int64)
            of = text[long]
            if slots is not None:
                feature = slots[feature]
                of, feature = of[feature >= 0], feature[feature >= 0]
            found.append(of * TABLE + feature)
        yield np.unique(np.concatenate(found))


def telling_features(array: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Features whose presence departs most from chance for some category (chi-squared).

    Texts are counted block by block, so only one count per feature and category is held.
    """
    size, chosen = len(labels), set()
    total, seen = np.zeros(TABLE, np.int32), np.zeros((labels.shape[1], TABLE), np.int32)
    for pairs in _blocks(array):
        text, feature = pairs // TABLE, pairs % TABLE
        np.add.at(total, feature, 1)
        for counts, positive in zip(seen, labels.T):
            np.add.at(counts, feature[positive[text] > 0], 1)
    often = np.flatnonzero(total >= 3)
    total = total[often]
    for counts, positive in zip(seen, labels.T):
        expected = total * positive.mean()
        strength = (counts[often] - expected) ** 2 / (expected * (1 - total / (size + 1)) + 0.5)
        best = np.argsort(-strength, kind="stable")[:TELLING]
        chosen.update(often[best[strength[best] > 6]].tolist())
    return np.array(sorted(chosen), np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """Logistic regression over sparse features and a few dense inputs."""

    weights: np.ndarray
    dense: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(cls, text, feature, dense, target, rows, features, steps: int = 250, rate: float = 0.5,
            decay: float = 2e-4) -> Linear:
        """Adaptive gradient steps on the rows flagged in ``rows``."""
        keep = rows[text]
        text, feature = text[keep], feature[keep]
        model = cls(np.zeros(features), np.zeros(dense.shape[1]))
        seen = [np.full(features, 1e-6), np.full(dense.shape[1], 1e-6), 1e-6]
        for _ in range(steps):
            wrong = np.where(rows, target - model.predict(text, feature, dense), 0) / max(1, rows.sum())
            slopes = (np.bincount(feature, wrong[text], minlength=features) - decay * model.weights,
                      wrong @ dense - decay * model.dense, wrong.sum())
            seen = [s + g ** 2 for s, g in zip(seen, slopes)]
            step = [rate * g / np.sqrt(s) for s, g in zip(seen, slopes)]
            model.weights += step[0]
            model.dense += step[1]
            model.bias += step[2]
        return model

    def predict(self, text: np.ndarray, feature: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return _sigmoid(np.bincount(text, self.weights[feature], minlength=len(dense)) + dense @ self.dense + self.bias)


@dataclass
class ToxicityChain:
    slots: np.ndarray
    links: list[Linear] = field(default_factory=list)

    def predict(self, array: pa.Array) -> np.ndarray:
        """Probability of each category (columns, in order) for each text."""
        text, feature = contained(array, self.slots)
        chances = np.zeros((len(array), 0))
        for link in self.links:
            chances = np.column_stack([chances, link.predict(text, feature, chances)])
        return chances


def fit_toxicity_chain(rows: list[tuple[str, list[int]]], seed: int = 5) -> ToxicityChain:
    """Fit on (text, one 0 or 1 per category) pairs."""
    labels = np.array([y for _, y in rows], float)
    array = pa.array([t for t, _ in rows], pa.string())
    telling = telling_features(array, labels)
    slots = np.full(TABLE, -1, np.int32)
    slots[telling] = np.arange(len(telling))
    text, feature = contained(array, slots)
    fold = np.random.default_rng(seed).permutation(len(rows)) % FOLDS
    everyone, inputs, chain = np.ones(len(rows), bool), np.zeros((len(rows), 0)), ToxicityChain(slots)
    for target in labels.T:
        chain.links.append(Linear.fit(text, feature, inputs, target, everyone, len(telling)))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            part = Linear.fit(text, feature, inputs, target, fold != k, len(telling))
            unseen = np.where(fold == k, part.predict(text, feature, inputs), unseen)
        inputs = np.column_stack([inputs, unseen])
    return chain


def detect_toxicity(docs: DataFrame, labelled: DataFrame, categories: list[str], text: str = "text",
                    into: str = "toxicity", most_chars: int = 2 * SAMPLE_CHARS) -> DataFrame:
    """``docs`` with a struct ``into`` that holds a probability per category.

    ``labelled`` has a text and a 0 or 1 in each column of ``categories``; the
    last one should be the verdict that the others lead up to.  A null label
    counts as 0.  The chain is fitted on whole texts up to ``most_chars``
    characters.  A null or empty text, and every text if no row is labelled
    1 for a category, gets a low probability there.
    """
    marks = F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in categories))
    rows = labelled_sample(labelled.select(text, marks.alias("marks")), text, "marks", most_chars)
    chain = fit_toxicity_chain(rows or [("", [0] * len(categories))])
    held = docs.sparkSession.sparkContext.broadcast(chain)
    fields = ", ".join(f"`{c}` double" for c in categories)
    return append_struct(docs, into, fields, lambda: lambda batch: dict(
        zip(categories, held.value.predict(texts(batch, text)).T)))
