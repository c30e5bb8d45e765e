"""Remove long passages that occur anywhere else, in the same text or another.

Every passage of ``length`` bytes contains an anchor: the short gram with the
smallest hash, the first one if there are several.  Equal passages have equal
anchors, so only stretches of text around equal anchors need to be compared.
Equal stretches are counted before any bytes move; one of each kind is then
sorted into a suffix array, where repeated passages are neighbours.  An anchor
with too many different stretches for one array is split by the bytes beside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import append_struct, text_blocks
from starweave.llm.hashing import SpanHash, mix, word_spans
from starweave.llm.suffixes import common_prefixes, suffix_array
from starweave.operators.stage import materialize

LENGTH = 400
#: Passages that one step looks at; their places fit into the low bits of a hash.
STEP = (1 << 20) - (1 << 12)
_PLACE = np.uint64((1 << 20) - 1)
#: Bytes in one suffix array, about.
SORT_BYTES = 256 << 10
#: Bytes around one anchor that one suffix array takes; an anchor with more is split first.
MOST_BYTES = 2 << 20
#: Parts into which one step splits the places that a passage can have around its anchor.
PARTS = 4
#: Fills short words up; UTF-8 has no such byte.
FILL = 0xFF


def _gram(length: int) -> int:
    """Bytes of an anchor."""
    return max(1, length * 4 // 25)


def _places(length: int) -> int:
    """Places that an anchor can have in a passage."""
    return length - _gram(length) + 1


def widen(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts whose words are filled up so that each takes ``width`` bytes with the space after it.

    Returns the bytes, the texts' offsets, and the new place of every old byte.
    """
    starts, ends, _ = word_spans(data, offsets)
    moved = np.zeros(len(data) + 1, np.int64)
    moved[ends] = np.maximum(width - 1 - (ends - starts), 0)
    places = np.arange(len(data) + 1) + np.cumsum(moved)
    wide = np.full(places[-1], FILL, np.uint8)
    wide[places[:-1]] = data
    return wide, places[offsets], places[:-1]


def _widened(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` (row, text) with filled-up words, as bytes."""
    def run(batches):
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column(1), 1 << 18):
                data, offsets, _ = widen(data, offsets, width)
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - begin, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), column.cast(pa.binary())], names=["row", "text"])

    return texts.mapInArrow(run, f"row {texts.schema['row'].dataType.simpleString()}, text binary")


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH):
    """Runs of passages with one anchor: text, first start, end of starts, anchor's hash, digest of the bytes."""
    gram, wide = _gram(length), _places(length)
    for base in range(0, len(data) - length + 1, STEP):
        part = data[base:base + STEP + length - 1]
        hashed, at = SpanHash(part, lower=False), np.arange(len(part) - gram + 1)
        grams = hashed(at, at + gram)
        low, width = (grams & ~_PLACE) | at.astype(np.uint64), 1
        while width * 2 <= wide:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if width < wide:
            low = np.minimum(low[:width - wide], low[wide - width:])
        anchor = (low & _PLACE).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(base, base + len(anchor)), "right") - 1
        inside = np.arange(base, base + len(anchor)) + length <= offsets[text + 1]
        edge = np.ones(len(anchor), bool)
        edge[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(anchor))
        first, last = first[inside[first]], last[inside[first]]
        own = text[first]
        yield own, first + base - offsets[own], last + base - offsets[own], grams[anchor[first]], hashed(first, last + length - 1)


def _stretches(texts: DataFrame, find) -> DataFrame:
    """What ``find`` yields for blocks of ``texts`` (row, text), as a table."""
    def run(batches):
        for batch in batches:
            for begin, _, data, offsets in text_blocks(batch.column(1), 1 << 18):
                for text, first, last, key, kind in find(data, offsets):
                    yield pa.RecordBatch.from_pydict({
                        "row": batch.column(0).take(pa.array(text + begin)), "first": first.astype(np.int64),
                        "last": last.astype(np.int64), "key": key.view(np.int64), "kind": kind.view(np.int64)})

    row = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(run, f"row {row}, first bigint, last bigint, key bigint, kind bigint")


def repeated_starts(stretches: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Per stretch, ranges of starts whose passage also starts elsewhere in the list."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    ends = np.cumsum([len(s) for s in stretches])
    starts = ends - [len(s) for s in stretches]
    whole = np.zeros(len(data) + 1, bool)
    for a, b in zip(starts, ends):
        whole[a:max(a, b - length + 1)] = True
    order = suffix_array(data, length)
    order = order[whole[order]]
    equal = common_prefixes(data, order, length) >= length if len(order) > 1 else np.zeros(0, bool)
    found = np.zeros(len(data) + 2, np.int8)
    found[1 + order[:-1][equal]] = found[1 + order[1:][equal]] = 1
    step = np.diff(found)
    opens, closes = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    own = np.searchsorted(ends, opens, "right")
    out: list[list[tuple[int, int]]] = [[] for _ in stretches]
    for k, a, b in zip(own.tolist(), opens.tolist(), closes.tolist()):
        out[k].append((int(a - starts[k]), int(b - starts[k])))
    return out


def _sorted_ranges(pieces: DataFrame, length: int) -> DataFrame:
    """Suffix arrays over whole groups of one key, several groups at a time."""
    def ranges(rows):
        made = [(key, kind, a, b) for (key, kind, _), found in zip(rows, repeated_starts([r[2] for r in rows], length)) for a, b in found]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*made) if made else ([],) * 4)], names=["key", "kind", "from", "to"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for key, kind, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORT_BYTES and key != rows[-1][0]:
                    yield ranges(rows)
                    rows, size = [], 0
                rows.append((key, kind, piece))
                size += len(piece)
        if rows:
            yield ranges(rows)

    return (pieces.select("key", "kind", "piece").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key bigint, kind bigint, from bigint, to bigint"))


def narrow_stretches(data: np.ndarray, offsets: np.ndarray, width: int, length: int = LENGTH):
    """Parts of stretches whose passages begin at most ``width`` places apart, seen from the anchor.

    Such passages share all but ``width - 1`` of their bytes, and these name the
    part: equal passages stay together, and stretches that differ near the
    anchor part ways.  Yields the same arrays as ``anchored_stretches``.
    """
    hashed, begin = SpanHash(data, lower=False), offsets[:-1]
    size = np.diff(offsets) - length + 1
    grams = begin[:, None] + np.arange(_places(length))
    anchor = np.argmin(hashed(grams, grams + _gram(length)) & ~_PLACE, axis=1)
    for part in range(-(-_places(length) // width)):
        latest = anchor - part * width
        earliest = latest - width + 1
        first, last = np.maximum(earliest, 0), np.minimum(latest + 1, size)
        own = np.flatnonzero(first < last)
        at, first, last = begin[own], first[own], last[own]
        shared = hashed(at + latest[own], at + earliest[own] + length)
        yield own, first, last, mix(shared + np.uint64(part + 1)), hashed(at + first, at + last + length - 1)


def _repeated_starts_of(texts: DataFrame, stretches: DataFrame, length: int, width: int, most_bytes: int) -> DataFrame:
    """Ranges ``from``, ``to`` of starts in ``texts`` (row, text) whose passage also starts elsewhere.

    Small tables are stored before they are joined to the stretches: only then
    can Spark split the rows of a very common anchor over several tasks.
    """
    anchors = stretches.groupBy("key").agg(F.count("*").alias("times"), F.min("kind").alias("a"), F.max("kind").alias("b"))
    shared = materialize(anchors.where("times > 1").select("key", (F.col("a") != F.col("b")).alias("mixed")), "shared-anchors")
    repeated = materialize(stretches.join(shared, "key"), "repeated-stretches")
    kinds = materialize(repeated.groupBy("key", "kind").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "first", "last")).alias("one"), F.first("mixed").alias("mixed")), "kinds")
    found = kinds.where("times > 1").select("key", "kind", F.lit(0).cast("long").alias("from"), (F.col("one.last") - F.col("one.first")).alias("to"))

    wanted = kinds.where("mixed").groupBy("one.row").agg(F.collect_list(F.struct("key", "kind", "one.first", "one.last")).alias("pieces"))
    cut = F.transform("pieces", lambda p: F.struct(
        p["key"].alias("key"), p["kind"].alias("kind"),
        F.substring(F.col("text").cast("binary"), p["first"].cast("int") + 1, (p["last"] - p["first"]).cast("int") + length - 1).alias("piece")))
    pieces = materialize(texts.join(wanted, "row").select(F.explode(cut).alias("p")).select("p.*"), "pieces")
    crowded = materialize(pieces.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("size"))
                          .where(F.col("size") > most_bytes).select("key"), "crowded-anchors")
    if width == 1 or crowded.isEmpty():
        found = found.union(_sorted_ranges(pieces, length))
    else:
        found = found.union(_sorted_ranges(pieces.join(crowded, "key", "left_anti"), length))
        crowd = pieces.join(crowded, "key", "left_semi").select(F.struct("key", "kind").alias("row"), F.col("piece").alias("text"))
        width = -(-width // PARTS)
        narrow = materialize(_stretches(crowd, lambda data, offsets: narrow_stretches(data, offsets, width, length)), "narrow-stretches")
        inside = _repeated_starts_of(crowd, narrow, length, width, most_bytes)
        found = found.union(inside.select("row.key", "row.kind", "from", "to"))
    return repeated.join(found, ["key", "kind"]).select("row", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))


def remove_repeats(docs: DataFrame, identity: str = "doc_id", text: str = "text", into: str = "unique",
                   length: int = LENGTH, most_bytes: int = MOST_BYTES, word_bytes: int = 1) -> DataFrame:
    """``docs`` with a struct ``into``: n_bytes, n_removed, n_spans and the kept bytes.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts elsewhere in any text, judged on the input.  All copies go, so a text of
    at least ``length`` bytes that occurs twice keeps nothing.  A null text is
    read as empty; shorter texts stay whole.

    A word counts as ``word_bytes`` bytes at least, with the space after it.  So
    passages of more than ``length / word_bytes`` words go too, however short these are.
    """
    row = F.xxhash64(identity, text)
    keyed = docs.select(row.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    wide = word_bytes > 1
    find = lambda data, offsets: anchored_stretches(*(widen(data, offsets, word_bytes)[:2] if wide else (data, offsets)), length)
    stretches = materialize(_stretches(keyed, find), "stretches")
    starts = _repeated_starts_of(_widened(keyed, word_bytes) if wide else keyed, stretches, length, _places(length), most_bytes)
    spans = starts.groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("_spans"))
    spans = materialize(spans, "repeated-spans")
    marked = docs.drop("_row", "_spans").withColumn("_row", row).join(spans.withColumnRenamed("row", "_row"), "_row", "left")

    def trim(batch):
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for value, found in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column("_spans").to_pylist()):
            value, kept, at, runs = value or b"", [], 0, []
            places = widen(np.frombuffer(value, np.uint8), np.array([0, len(value)]), word_bytes)[2] if wide and found else None
            for a, b in sorted((s["from"], s["to"] + length - 1) for s in found or ()):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            if places is not None:
                runs = np.searchsorted(places, runs).tolist()
            for a, b in runs:
                kept.append(value[at:a])
                at = b
            kept = b"".join([*kept, value[at:]])
            for name, item in zip(out, (len(value), len(value) - len(kept), len(runs), kept)):
                out[name].append(item)
        return out

    fields = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return append_struct(marked, into, fields, lambda: trim).drop("_row", "_spans")
