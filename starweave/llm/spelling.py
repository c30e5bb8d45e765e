"""Spelling variants: words one letter apart, the rarer ones grouped under the frequent ones.

Words are compared by their letter counts.  Within a block, one matrix
product (a Gram matrix) gives all squared distances between the counts; one
edit moves them by at most two, so only such pairs are looked at letter by
letter.  A block holds words of two neighbouring lengths that share their
first or last half, since one edit leaves one of the halves as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import texts
from starweave.operators.stage import materialize

#: Words of a block that are compared with each other at once; a larger block is dealt in tiles.
TILE = 4096
#: Words that one task compares, about.
TASK_WORDS = 1 << 16
#: Distinct words that a task counts before it passes them on.
HELD = 1 << 19
#: Columns of a matrix of letter counts.
LETTERS = 32

# Words are runs of A-Z, a-z and U+00C0-U+00FF: as Latin-1, one byte each.  A-Z count as a-z.
_LOWER_OR_SPACE = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text in order, lower-cased, as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(_LOWER_OR_SPACE).split()


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and count ``n`` of all words of at least ``min_length`` letters that occur ``min_count`` times."""
    def run(batches):
        counts: Counter[bytes] = Counter()
        passed_on = lambda: pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for value in batch.column(0):
                counts.update(w for w in letter_runs(value.as_py()) if len(w) >= min_length)
                if len(counts) >= HELD:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    found = docs.select(text).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def edited_once(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts per word.  Letters that share a column can only shorten distances."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) % LETTERS
    cells = np.repeat(np.arange(len(words)), [len(w) for w in words]) * LETTERS + letters
    return np.bincount(cells, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def _near_pairs(words: list[str], pieces: np.ndarray, counts: np.ndarray, lengths: np.ndarray,
                size: int, is_start: bool, is_mixed: bool) -> Iterator[tuple[int, int]]:
    """Places of near words in one tile of a block for words of ``size`` and ``size + 1`` letters.

    In a mixed tile, one of two pieces, only words of different ones are compared.
    A pair that shares both halves belongs to the block of its first half.
    """
    one = np.flatnonzero(pieces == pieces[0])
    two = np.flatnonzero(pieces != pieces[0]) if is_mixed else one
    squares = np.einsum("ij,ij->i", counts, counts)
    distances = squares[one, None] + squares[None, two] - 2 * (counts[one] @ counts[two].T)
    rows, columns = np.nonzero((distances <= 2) & (np.minimum(lengths[one, None], lengths[None, two]) == size))
    rows, columns = one[rows], two[columns]
    if two is one:
        rows, columns = rows[rows < columns], columns[rows < columns]
    half = size // 2
    for i, j in zip(rows.tolist(), columns.tolist()):
        a, b = words[i], words[j]
        if (is_start or a[:half] != b[:half]) and edited_once(a, b):
            yield i, j


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the edges of their tiles; a tile that the next batch may continue waits for it."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        changed = np.zeros(max(rows.num_rows - 1, 0), bool)
        for name in ("block", "low", "high"):
            values = rows.column(name).to_numpy()
            changed |= values[1:] != values[:-1]
        edges = np.flatnonzero(changed) + 1
        if len(edges):
            yield rows.slice(0, edges[-1]), np.concatenate([[0], edges])
            rows = rows.slice(edges[-1])
        waiting = rows
    if waiting is not None and waiting.num_rows:
        yield waiting, np.array([0, waiting.num_rows])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and run of tiles: the number of near words and the most frequent one."""
    for rows, edges in _whole_tiles(batches):
        words, counts = rows.column("word").to_pylist(), rows.column("n").to_pylist()
        pieces, sizes, starts, low, high = (rows.column(name).to_numpy() for name in ("piece", "size", "is_start", "low", "high"))
        lengths, vectors = np.array([len(w) for w in words]), letter_counts(words)
        best: dict[str, tuple[int, int, str]] = {}
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                for i, j in _near_pairs(words[a:b], pieces[a:b], vectors[a:b], lengths[a:b], int(sizes[a]), bool(starts[a]), low[a] != high[a]):
                    for own, other in ((a + i, a + j), (a + j, a + i)):
                        near, n, form = best.get(words[own], (0, 0, ""))
                        more = (-counts[other], words[other]) < (-n, form)
                        best[words[own]] = (near + 1, *((counts[other], words[other]) if more else (n, form)))
        near, n, form = zip(*best.values()) if best else ((), (), ())
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(best), pa.string()), "n_near": pa.array(near, pa.int64()),
                                          "form": pa.array(form, pa.string()), "form_n": pa.array(n, pa.int64())})


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """Of every ``word`` that has near ones: their number ``n_near``, and the most frequent as ``form`` with ``form_n``.

    ``words`` has distinct words and their counts ``n``; of equally frequent near words the smallest counts.
    """
    length, blocks = F.length("word"), []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        halves = ((True, F.substring("word", F.lit(1), half)), (False, F.substring("word", length - shorter + half + 1, shorter - half)))
        blocks += [F.struct(shorter.alias("size"), F.lit(is_start).alias("is_start"), text.alias("half")) for is_start, text in halves]
    keyed = words.select("word", "n", F.explode(F.array(*blocks)).alias("of")).select(
        "word", "n", "of.size", "of.is_start", F.xxhash64("of").alias("block"))
    keyed = materialize(keyed, "word-blocks")
    tiles = F.ceil(F.col("members") / tile)
    shared = keyed.groupBy("block").agg(F.count("*").alias("members")).where("members > 1").select("block", "members", tiles.cast("int").alias("tiles"))
    compared = shared.agg(F.sum(F.col("members") * F.col("tiles"))).first()[0] or 0
    dealt = keyed.join(shared.drop("members"), "block").withColumn("piece", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "word", "n", "size", "is_start", "piece", "block", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    place = ["block", "low", "high"]
    found = dealt.repartition(2 + compared // TASK_WORDS, *place).sortWithinPartitions(*place).mapInArrow(
        _compare, "word string, n_near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of its chain of forms.  Every round doubles the steps that are known."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_variants(words: DataFrame, times: int = 2, tile: int = TILE) -> DataFrame:
    """Every word with the more frequent spelling it may stand for.

    ``words`` has distinct words and their counts ``n``.  ``form`` is the most
    frequent word one edit away, if it is ``times`` as frequent (``form_n``);
    else both are null.  ``root`` is the last form of the chain, or the word
    itself.  ``n_near`` counts the words one edit away.
    """
    words = materialize(words.select("word", "n"), "words")
    near = words.join(near_words(words, tile), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = materialize(near.select("word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
