"""Collocations: phrases of two or three words that occur together more than their parts explain.

Counting uses stripes: a prefix keys a counter of what follows it, and the
stripes of all tasks are added up element by element.  A level's prefixes are
the phrases counted by the level before: words, then pairs of words, whose
follower is the pair that overlaps them.  So a stripe gives the extensions of
its prefix, an entry is the total of the next level's prefix, and the largest
entries tell which phrases a longer one covers.  A phrase that is frequent has
only frequent parts, so each level leaves out what the level before ruled out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import text_blocks, texts
from starweave.llm.hashing import SpanHash, mix, word_spans
from starweave.operators.stage import materialize

#: Bytes that end a piece of text; no phrase goes over them.  Spaces and tabs end a word.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE, _ENDS_WORD = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_ENDS_WORD[list(PIECE_ENDS + b" \t")] = True
#: Slots of the table that tells tasks how frequent a prefix is, and the parts in which it is built.
SLOTS, PARTS = 1 << 22, 64
#: Entries that a task adds up before it passes them on.
HELD = 1 << 21
#: Occurrences for which one group of stripes is planned, and from which a stripe is split (a power of two).
GROUP_BITS = 20


def _followed_by(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of phrases by the names of their two parts."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def _slot(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(42)).astype(np.int64)


def _words(batch: pa.RecordBatch):
    """Per block of texts: its lower-cased bytes; start, end, text and name of each word; whether the next word follows it."""
    languages = batch.column("language").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                      for name in languages.dictionary.to_pylist()], np.uint64)
    seeds = seeds[languages.indices.to_numpy(zero_copy_only=False)]
    for first, end, data, offsets in text_blocks(texts(batch, "text")):
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, places = word_spans(data, offsets, _ENDS_WORD)
        text = np.repeat(np.arange(first, end), np.diff(places))
        piece = np.cumsum(_ENDS_PIECE[data])[starts]
        linked = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        yield data, starts, ends, text, mix(SpanHash(data, lower=False)(starts, ends) + seeds[text]), linked


def _count_words(docs: DataFrame) -> DataFrame:
    """Every word of every language with its name and count."""
    def run(batches):
        for batch in batches:
            languages = batch.column("language")
            for data, starts, ends, text, names, _ in _words(batch):
                found, at, counts = np.unique(names, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(text[at])), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(found.view(np.int64)), pa.array(counts)], names=["language", "word", "id", "n"])

    counted = docs.mapInArrow(run, "language string, word string, id long, n long")
    return counted.groupBy("language", "word", "id").agg(F.sum("n").alias("n"))


def _frequencies(frequent: DataFrame) -> np.ndarray:
    """For each slot of names, the bits of its largest count, or 0 if no name is frequent; always ``SLOTS`` bytes."""
    slot = F.shiftrightunsigned("id", 42).cast("int")
    largest = frequent.groupBy(slot.alias("slot")).agg(F.max("n").alias("n"))

    def build(batches):
        parts = {}
        for batch in batches:
            slots, counts = batch.column("slot").to_numpy(), batch.column("n").to_numpy()
            for part in np.unique(slots // (SLOTS // PARTS)).tolist():
                own = slots // (SLOTS // PARTS) == part
                bits = parts.setdefault(part, np.zeros(SLOTS // PARTS, np.uint8))
                bits[slots[own] % (SLOTS // PARTS)] = np.floor(np.log2(counts[own])) + 1
        for part, bits in parts.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    table = np.zeros((PARTS, SLOTS // PARTS), np.uint8)
    for part, bits in largest.repartition(F.floor(F.col("slot") / (SLOTS // PARTS))).mapInArrow(build, "part int, bits binary").collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _added_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None):
    """Distinct entries of stripes: names, prefixes, followers and summed counts."""
    names = _followed_by(left, right)
    order = np.argsort(names)
    names = names[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(names)), bool), names[1:] != names[:-1]]))
    if counts is None:
        total = np.diff(np.append(first, len(names)))
    else:
        total = np.add.reduceat(counts[order], first) if len(first) else counts
    return names[first], left[order[first]], right[order[first]], total


def _blobs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` cut at ``edges``."""
    values = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def _extensions(docs: DataFrame, order: int, frequent: DataFrame, groups: int, min_count: int) -> DataFrame:
    """Phrases of ``order`` words that occur ``min_count`` times: prefix, follower, name and count.

    ``frequent`` holds the prefixes.  The stripe of a very frequent prefix is
    split by its followers' names, so no group grows with one prefix.
    """
    table = docs.sparkSession.sparkContext.broadcast(_frequencies(frequent))

    def stripes(lefts: list, rights: list) -> pa.RecordBatch:
        _, left, right, counts = _added_up(np.concatenate(lefts), np.concatenate(rights))
        bits = table.value[_slot(left)].astype(np.int64)
        part = right & ((1 << np.maximum(bits - GROUP_BITS, 0)) - 1).astype(np.uint64)
        group = (mix(left + part) % np.uint64(groups)).astype(np.int64)
        order_ = np.lexsort((left, group))
        left, right, counts, group = left[order_], right[order_], counts[order_], group[order_]
        new_group = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        new_stripe = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (left[1:] != left[:-1])]))
        entries = np.append(new_group, len(left))
        heads = np.append(np.searchsorted(new_stripe, new_group), len(new_stripe))
        return pa.RecordBatch.from_pydict({
            "group": pa.array(group[new_group]), "prefixes": _blobs(left[new_stripe], heads),
            "sizes": _blobs(np.diff(np.append(new_stripe, len(left))).astype(np.uint32), heads),
            "followers": _blobs(right, entries), "counts": _blobs(counts.astype(np.uint32), entries)})

    def count(batches):
        lefts, rights, held = [], [], 0
        for batch in batches:
            for *_, names, linked in _words(batch):
                for _ in range(order - 2):
                    names, linked = _followed_by(names[:-1], names[1:]), linked[:-1] & linked[1:]
                known = table.value[_slot(names)] > 0
                at = np.flatnonzero(linked & known[:-1] & known[1:])
                lefts.append(names[at])
                rights.append(names[at + 1])
                held += len(at)
                if held >= HELD:
                    yield stripes(lefts, rights)
                    lefts, rights, held = [], [], 0
        if held:
            yield stripes(lefts, rights)

    def merge(stored: pa.Table) -> pa.Table:
        values = {name: np.frombuffer(b"".join(stored.column(name).to_pylist()), kind) for name, kind in (
            ("prefixes", np.uint64), ("sizes", np.uint32), ("followers", np.uint64), ("counts", np.uint32))}
        names, left, right, total = _added_up(
            np.repeat(values["prefixes"], values["sizes"]), values["followers"], values["counts"].astype(np.int64))
        kept = total >= min_count
        return pa.table({"left": left[kept].view(np.int64), "right": right[kept].view(np.int64),
                         "id": names[kept].view(np.int64), "n": total[kept]})

    made = docs.mapInArrow(count, "group long, prefixes binary, sizes binary, followers binary, counts binary")
    return made.groupBy("group").applyInArrow(merge, "left long, right long, id long, n long")


def _score(a: Column, left: Column, right: Column, cut: int) -> Column:
    """A cut's score with its number and parts; decimals of 38 digits keep it exact."""
    exact = lambda c: c.cast("decimal(15,0)")
    F_div = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact(a) * exact(a), exact(left) * exact(right))
    return F.struct(F_div.cast("long").alias("score"), F.lit(cut).alias("cut"), left.alias("l"), right.alias("r"))


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, counts and ``score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the
    weakest cut, ``n`` the language's words, and ``score`` the millionths
    ``a * a / (l * r)``, rounded down.  A phrase is left out if a longer one
    that contains it has ``covered`` per cent of its count.  A null language
    counts as ``und``; null and empty texts have no words.  Words and phrases
    are told apart by 64-bit hashes.
    """
    docs = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).alias("text"))
    every_word = materialize(_count_words(docs), "phrase-words")
    totals = every_word.groupBy("language").agg(F.sum("n").alias("total"))
    groups = 1 + ((every_word.agg(F.sum("n")).first()[0] or 0) >> GROUP_BITS)
    words = every_word.where(F.col("n") >= min_count)
    pairs = materialize(_extensions(docs, 2, words, groups, min_count), "phrase-pairs")
    triples = materialize(_extensions(docs, 3, pairs, groups, min_count), "phrase-triples")

    end = lambda side: words.select(F.col("id").alias(side), F.struct("language", "word", "n").alias(f"{side}_word"))
    pairs = pairs.join(end("left"), "left").join(end("right"), "right").select("id", "n", "left_word", "right_word")
    part = lambda side: pairs.select(F.col("id").alias(side), F.struct("n", "left_word", "right_word").alias(f"{side}_pair"))
    longest = triples.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longest"))
    n = F.col("n")
    two = pairs.join(longest, "id", "left").where(F.coalesce(100 * F.col("longest") < covered * n, F.lit(True))).select(
        F.col("left_word.language").alias("language"), F.concat_ws(" ", "left_word.word", "right_word.word").alias("phrase"),
        n.alias("a"), _score(n, F.col("left_word.n"), F.col("right_word.n"), 1).alias("cut"))
    three = triples.join(part("left"), "left").join(part("right"), "right").select(
        F.col("left_pair.left_word.language").alias("language"),
        F.concat_ws(" ", "left_pair.left_word.word", "right_pair.left_word.word", "right_pair.right_word.word").alias("phrase"),
        n.alias("a"), F.least(_score(n, F.col("left_pair.left_word.n"), F.col("right_pair.n"), 1),
                              _score(n, F.col("left_pair.n"), F.col("right_pair.right_word.n"), 2)).alias("cut"))
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each part of a language is cut to its own best first, so none is sorted as a whole.
    found = two.unionByName(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(1024)))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    found = found.withColumn("place", rank("language", "part")).where(F.col("place") <= top)
    found = found.withColumn("rank", rank("language").cast("long")).where(F.col("rank") <= top)
    return found.join(totals, "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
