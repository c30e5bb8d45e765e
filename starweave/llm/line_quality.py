"""Document quality from lines that a chain model labels good or bad.

A line's features are bins of its character mix, its words and its length,
together with those of the lines before and after it.  A document's quality is
the mean of its lines' marginal probabilities of being good, each weighted by
the line's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starweave.llm.batches import append_struct, text_blocks, texts
from starweave.llm.crf import Crf, marginals
from starweave.llm.hashing import SpanHash, word_spans
from starweave.llm.labelled import SAMPLE_CHARS, labelled_sample

_NEWLINE = np.arange(256) == 10
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARK = np.isin(np.arange(256), list(b"#*$%&|<>!@^~_=+\\{}[]"))
_STOP = np.isin(np.arange(256), list(b".?:"))
#: Upper bounds of the bins for shares; lengths are binned by their logarithm.
_SHARES = np.array([0.0, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])
BINS, MEASURES = 16, 8


def line_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Feature ids of each line: its own bins, then those of its neighbours."""
    count = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    inside = lambda sums: sums[ends] - sums[starts]
    size = ends - starts
    word_starts, word_ends, _ = word_spans(data, np.array([0, len(data)]))
    word = SpanHash(data)(word_starts, word_ends)
    line = np.searchsorted(starts, word_starts, "right") - 1
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    words = np.bincount(line, minlength=len(starts))
    repeats = np.bincount(line, again, minlength=len(starts))
    shares = [inside(count(kind[data])) / size for kind in (_UPPER, _DIGIT, _MARK, _STOP)]
    shares.append(repeats / np.maximum(words, 1))
    columns = [np.searchsorted(_SHARES, share, "left") for share in shares]
    columns += [np.minimum(np.log2(size + 1), BINS - 1).astype(int),
                np.minimum(size / np.maximum(words, 1), BINS - 1).astype(int),
                np.minimum(np.log2(words + 1), BINS - 1).astype(int)]
    own = np.stack(columns, axis=1) + np.arange(MEASURES) * BINS
    first, last = np.zeros(len(own), bool), np.zeros(len(own), bool)
    full = places[1:] > places[:-1]
    first[places[:-1][full]] = last[places[1:][full] - 1] = True
    width, edge = MEASURES * BINS, 3 * MEASURES * BINS
    before = np.where(first[:, None], edge, np.roll(own, 1, axis=0) + width)
    after = np.where(last[:, None], edge + 1, np.roll(own, -1, axis=0) + 2 * width)
    return np.concatenate([own, before, after], axis=1)


@dataclass
class LineQuality:
    chain: Crf

    def predict(self, array: pa.Array) -> dict[str, list]:
        """Score of each text and how many of its lines are rather bad than good."""
        out = {"score": [], "lines": [], "bad_lines": []}
        for _, _, data, offsets in text_blocks(array):
            starts, ends, places = word_spans(data, offsets, _NEWLINE)
            chance, _ = marginals(self.chain.scores(line_features(data, starts, ends, places)), places[1:],
                                  self.chain.transitions)
            size = (ends - starts).astype(float)
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[places])
            score = total(chance[:, 1] * size) / np.maximum(total(size), 1)
            out["score"] += np.clip(score, 0, 1).tolist()
            out["lines"] += np.diff(places).tolist()
            out["bad_lines"] += total(chance[:, 1] < 0.5).astype(int).tolist()
        return out


def fit_line_quality(rows: list[tuple[str, int]]) -> LineQuality:
    """Fit on (text, 0 or 1) pairs; every line starts with its text's label."""
    active, lines = [], []
    for _, _, data, offsets in text_blocks(pa.array([text for text, _ in rows], pa.string())):
        starts, ends, places = word_spans(data, offsets, _NEWLINE)
        active.append(line_features(data, starts, ends, places).astype(np.int16))
        lines.append(np.diff(places))
    lines = np.concatenate(lines)
    gold = np.repeat(np.array([label for _, label in rows], int), lines)
    return LineQuality(Crf(3 * MEASURES * BINS + 2, 2).fit(np.concatenate(active), np.cumsum(lines), gold, passes=4))


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality",
                  into: str = "quality_of_lines", most_chars: int = SAMPLE_CHARS) -> DataFrame:
    """``docs`` with a struct ``into``: score (0 to 1), lines and bad_lines.

    ``labelled`` holds texts with a label 1 (good) or 0 (bad); the model is
    fitted on whole texts of it up to ``most_chars`` characters.  A text that
    is null or has no line with a character scores 0.  Without any label of
    both kinds every other text scores 0.5.
    """
    rows = [(t, int(y)) for t, y in labelled_sample(labelled, text, label, most_chars) if t.strip("\n")]
    model = fit_line_quality(rows) if len({y for _, y in rows}) == 2 else LineQuality(Crf(3 * MEASURES * BINS + 2, 2))
    held = docs.sparkSession.sparkContext.broadcast(model)
    return append_struct(docs, into, "score double, lines bigint, bad_lines bigint",
                         lambda: lambda batch: held.value.predict(texts(batch, text)))
