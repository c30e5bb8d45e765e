"""Language identification that labels every word with a chain model.

A word's features are its affixes, its inner three-letter runs and its place
in a lexicon of frequent words.  Transitions are learned from sequences in
which the language changes, so a text that mixes languages is labelled word
by word; a document's score for a language is the mean of its words' marginal
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starweave.llm.batches import append_struct, text_blocks, texts
from starweave.llm.crf import Crf, marginals
from starweave.llm.hashing import SpanHash, word_spans
from starweave.llm.labelled import SAMPLE_CHARS, sample_of_each_label

#: Letters make words; bytes over 0x7F belong to letters of other alphabets.
_GAP = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])
TABLE = 1 << 16
LEXICON = 2000
#: Bytes from the start and from the end of a word that make its affixes, and its inner runs.
AFFIXES, INNER = (1, 2, 3, 4), (1, 3)
NONE = "und"
#: Bytes of text whose words run through the chain together.
CHAIN_BYTES = 8 << 20


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Feature ids of each word: lexicon entry, affixes and inner runs, one column each."""
    hashed = SpanHash(data)
    word = hashed(starts, ends)
    at = np.minimum(np.searchsorted(lexicon, word), len(lexicon) - 1)
    columns = [np.where(lexicon[at] == word, TABLE + 1 + at, TABLE).astype(np.int32)]
    spans = [(starts, np.minimum(starts + k, ends)) for k in AFFIXES]
    spans += [(np.maximum(ends - k, starts), ends) for k in AFFIXES]
    spans += [(np.minimum(starts + k, ends), np.minimum(starts + k + 3, ends)) for k in INNER]
    for kind, (a, b) in enumerate(spans):
        columns.append(((hashed(a, b) + np.uint64(kind * 0x9E37)) % np.uint64(TABLE)).astype(np.int32))
    return np.stack(columns, axis=1)


@dataclass
class LanguageModel:
    labels: list[str]
    lexicon: np.ndarray
    chain: Crf

    def predict(self, array: pa.Array) -> dict[str, list]:
        """Language, its score, and every language's share of the words."""
        out = {"language": [], "score": [], "shares": []}
        for first, end, *_ in text_blocks(array, CHAIN_BYTES):
            scores, words, plain = [], [], []
            for _, _, data, offsets in text_blocks(array.slice(first, end - first)):
                starts, ends, places = word_spans(data, offsets, _GAP)
                scores.append(self.chain.scores(word_features(data, starts, ends, self.lexicon)))
                words.append(np.diff(places))
                letters = np.concatenate([[0], np.cumsum(~_GAP[data] & (data < 128))])
                plain.append(letters[offsets[1:]] > letters[offsets[:-1]])
            words, plain = np.concatenate(words), np.concatenate(plain)
            ends = np.cumsum(words)
            chance, _ = marginals(np.concatenate(scores), ends, self.chain.transitions)
            shares, full = np.zeros((len(words), len(self.labels))), words > 0
            if full.any():
                shares[full] = np.add.reduceat(chance, (ends - words)[full], axis=0, dtype=np.float64) / words[full, None]
            best = shares.argmax(axis=1)
            for row in range(end - first):
                letters = plain[row] or words[row] and any(map(str.isalpha, array[first + row].as_py()))
                out["language"].append(self.labels[best[row]] if letters else NONE)
                out["score"].append(min(1.0, float(shares[row, best[row]])) if letters else 0.0)
                out["shares"].append(shares[row].tolist() if letters else None)
        return out


def fit_language_model(rows: list[tuple[str, str]], turn: int = 40, seed: int = 3) -> LanguageModel:
    """Fit on (text, language) pairs.

    Training sequences mix runs of about ``turn`` words from texts of all
    languages, as in code-switched text, so transitions are learned too.
    """
    labels = sorted({label for _, label in rows})
    blocks = [(data, *word_spans(data, offsets, _GAP)) for _, _, data, offsets in text_blocks(pa.array([text for text, _ in rows], pa.string()))]
    word = np.concatenate([SpanHash(data)(starts, ends) for data, starts, ends, _ in blocks])
    known, counts = np.unique(word, return_counts=True)
    lexicon = np.sort(known[np.argsort(-counts, kind="stable")[:LEXICON]])
    words = np.concatenate([np.diff(places) for *_, places in blocks])
    gold = np.repeat([labels.index(label) for _, label in rows], words).astype(np.int64)
    active = np.concatenate([word_features(data, starts, ends, lexicon) for data, starts, ends, _ in blocks])
    places = np.concatenate([[0], np.cumsum(words)])
    rng = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([places, np.arange(0, len(word), turn)]))
    runs = np.stack([cuts[:-1], cuts[1:]], axis=1)[rng.permutation(len(cuts) - 1)]
    order = np.concatenate([np.arange(a, b) for a, b in runs])
    sizes = np.cumsum(runs[:, 1] - runs[:, 0])
    sequences = np.unique(np.concatenate([sizes[9::10], sizes[-1:]]))
    chain = Crf(TABLE + 1 + len(lexicon), len(labels))
    return LanguageModel(labels, lexicon, chain.fit(active[order], sequences, gold[order], passes=1))


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "lang",
                       into: str = "detected", most_chars: int = SAMPLE_CHARS // 3) -> DataFrame:
    """``docs`` with a struct ``into``: language, score (0 to 1) and every language's share.

    The model is fitted on whole texts of ``labelled`` up to ``most_chars``
    characters, shared out among the languages.  A text that is null or has no letter gets ``und`` and 0, and
    so does every text when nothing is labelled.  Only ``text`` is read from
    ``docs`` for a prediction.
    """
    rows = sample_of_each_label(labelled, text, label, most_chars)
    rows = [(t, x) for t, x in rows if any(map(str.isalpha, t))]
    fields = "language string, score double, shares array<double>"
    if not rows:
        empty = lambda batch: {"language": [NONE] * len(batch), "score": [0.0] * len(batch), "shares": [None] * len(batch)}
        return append_struct(docs, into, fields, lambda: empty)
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(rows))
    return append_struct(docs, into, fields, lambda: lambda batch: model.value.predict(texts(batch, text)))
