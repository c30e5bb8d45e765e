"""Log probability of texts under a unigram model of subword pieces.

The pieces and their order of frequency come from an existing vocabulary; one
pass of expectation over all training words turns them into probabilities.  A
word's probability sums over all its segmentations into pieces, and over the
word as one unit if training texts have it.  Frequent words are scored once and
sent along; all others are joined by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.llm.batches import texts
from starweave.llm.lattice import BYTES, Lattice
from starweave.operators.stage import materialize

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Frequent words that are sent to every task, about.
HEAD_WORDS = 1 << 18
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 19


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode().translate(_LOWER).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (bytes) and ``times`` over all texts."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "times": pa.array(counts.values(), pa.int64())})

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for value in texts(batch, text):
                counts.update(split_words(value.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(text).mapInArrow(run, "word binary, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def vocabulary_scores(model_file: str) -> dict[str, float]:
    """Starting scores of a vocabulary's pieces: the r-th most frequent one weighs 1 / r.

    Pieces with capitals A-Z are left out since texts are read in lower case.
    """
    known = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranked = sorted((-known.get_score(i), known.id_to_piece(i)) for i in range(known.get_piece_size())
                    if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i)))
    ranked = [p for _, p in ranked if not any("A" <= c <= "Z" for c in p)]
    weights = {p: 1 / (r + 1) for r, p in enumerate(ranked)} | {b: 1 / (len(ranked) + 1) for b in BYTES}
    total = sum(weights.values())
    return {p: log(w / total) for p, w in weights.items()}


def fit_pieces(words: DataFrame, scores: dict[str, float]) -> Lattice:
    """Piece probabilities from all distinct words, each taken once, as new words resemble rare ones."""
    held = words.sparkSession.sparkContext.broadcast(Lattice(scores))

    def run(batches):
        expected: defaultdict = defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                held.value.expect(word.decode(), expected)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(expected), pa.string()), "times": pa.array(expected.values(), pa.float64())})

    # One row per piece of the vocabulary at most.
    found = dict(map(tuple, words.select("word").mapInArrow(run, "piece string, times double")
                     .groupBy("piece").agg(F.sum("times")).collect()))
    # A piece that was never expected keeps a small share by its rank.
    weights = {p: found.get(p, 0.0) + len(scores) ** 0.5 * exp(s) for p, s in scores.items()}
    total = sum(weights.values())
    return Lattice({p: log(w / total) for p, w in weights.items()})


def word_score(times: int, pieces: float, total: int, distinct: int) -> float:
    """Log10 probability of a word: its own count, and the lattice for the share that new words take.

    That share grows with the distinct words seen among all ``total`` ones.
    """
    distinct = max(distinct, 1)
    seen = log(times + distinct * exp(pieces)) if times else log(distinct) + pieces
    return (seen - log(total + distinct)) / log(10)


def score_texts(docs: DataFrame, training: DataFrame, model_file: str, text: str = "text", into: str = "likelihood",
                head_words: int = HEAD_WORDS) -> DataFrame:
    """The other columns of ``docs`` with a struct ``into`` of log10 probabilities.

    It holds n_tokens, n_known, train_tokens, base_score (whole words, one added to every
    count) and score (subword lattice).  A text's tokens are its words and one end;
    a null text is read as empty.  Without training texts all words are unknown.
    """
    spark = docs.sparkSession
    words = materialize(count_words(training, text), "word-counts")
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    below = log10(total + distinct + 1)
    lattice = fit_pieces(words, vocabulary_scores(model_file))
    end = log10(max(ends, 1)) - log10(max(total + distinct, 1))
    # The count that about ``head_words`` words exceed; then only those leave their tasks.
    rank = F.percentile_approx("times", max(0.0, 1 - head_words / max(distinct, 1)), 100_000)
    least = words.agg(rank).first()[0] if distinct > head_words else 0
    head = {r[0]: (log10(r[1] + 1) - below, word_score(r[1], lattice.score(bytes(r[0]).decode()), total, distinct))
            for r in words.where(F.col("times") > least).collect()}
    head = {bytes(w): v for w, v in head.items()}
    held = spark.sparkContext.broadcast((head, lattice))

    others = docs.drop(text, "_tokens", "_known", "_base", "_score", "_rest", "_row")
    kind = StructType([*others.schema.fields])
    for name, of in (("_tokens", "long"), ("_known", "long"), ("_base", "double"), ("_score", "double")):
        kind = kind.add(name, of)
    kind = kind.add("_rest", spark.createDataFrame([], "r array<struct<word:binary,times:bigint>>").schema[0].dataType)
    arrow, names = to_arrow_schema(kind), others.columns

    def read(batches):
        known_words = held.value[0]
        for batch in batches:
            out = [[], [], [], [], []]
            for value in texts(batch, text):
                split, base, score, known, rest = split_words(value.as_py()), log10(ends + 1) - below, end, int(ends > 0), []
                for word, times in Counter(split).items():
                    found = known_words.get(word)
                    if found:
                        known, base, score = known + times, base + times * found[0], score + times * found[1]
                    else:
                        rest.append((word, times))
                for column, item in zip(out, (len(split) + 1, known, base, score, rest)):
                    column.append(item)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, arrow.field(len(kept) + i).type) for i, c in enumerate(out))], schema=arrow)

    first = materialize(docs.drop("_tokens", "_known", "_base", "_score", "_rest", "_row").mapInArrow(read, kind)
                        .withColumn("_row", F.monotonically_increasing_id()), "frequent-words")

    def rare(batches):
        for batch in batches:
            row, word, here, seen = batch.columns
            word, here, seen = word.dictionary_encode(), here.to_numpy(), seen.to_numpy()
            places = word.indices.to_numpy()
            first = np.unique(places, return_index=True)[1]
            scores = np.array([word_score(c, held.value[1].score(w.decode()), total, distinct)
                               for w, c in zip(word.dictionary.to_pylist(), seen[first].tolist())])
            yield pa.RecordBatch.from_pydict({"_row": row, "known": np.where(seen > 0, here, 0), "base": here * (np.log10(seen + 1) - below),
                                              "score": here * scores[places] if len(here) else np.zeros(0)})

    rest = first.select("_row", F.inline("_rest")).withColumnRenamed("times", "here").repartition("word")
    joined = rest.join(words, "word", "left").select("_row", "word", "here", F.coalesce("times", F.lit(0)).alias("times")).sortWithinPartitions("word")
    sums = joined.mapInArrow(rare, "_row bigint, known bigint, base double, score double").groupBy("_row").agg(
        *(F.sum(c).alias(c) for c in ("known", "base", "score")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return first.join(sums, "_row", "left").select(*(first[c] for c in names), F.struct(
        F.col("_tokens").alias("n_tokens"), plus("_known", "known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("_base", "base").alias("base_score"), plus("_score", "score").alias("score")).alias(into))
