"""Find benchmark passages in documents by Wu-Manber search over words.

The patterns are runs of ``window`` consecutive words of a benchmark item (a
shorter item is one pattern by itself).  Patterns of one length share tables:
a shift table over blocks of two words tells how far the search may jump, the
patterns that end in a block lie in its bucket, and a direct comparison
confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import append_struct, texts
from starweave.operators.stage import materialize

#: Lower-case letters, digits and all bytes of other alphabets make words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
WINDOW = 10
BLOCK = 2
#: Benchmark text that one pass over the documents searches for.
PASS_BYTES = 32 << 20

FIELDS = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


class PassageSearch:
    """Shift and bucket tables for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                at = words[end - self.block:end]
                self.shift[at] = min(self.shift.get(at, self.far), length - end)
            self.bucket[words[length - self.block:]].append((words, items))

    def find(self, words: list[bytes]):
        """Each occurrence as (first word, end, items), left to right."""
        shift, far, block, length, end = self.shift.get, self.far, self.block, self.length, self.length
        while end <= len(words):
            at = tuple(words[end - block:end])
            step = shift(at, far)
            if not step:
                whole = tuple(words[end - length:end])
                for pattern, items in self.bucket[at]:
                    if pattern == whole:
                        yield end - length, end, items
                step = 1
            end += step


def build_searches(items: list[tuple[str, str]], window: int = WINDOW) -> list[PassageSearch]:
    """One search per pattern length over (item id, text) pairs."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text or "")
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[start:start + size])].add(item)
    return [PassageSearch(size, patterns) for size, patterns in sorted(by_length.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", into: str = "passages", window: int = WINDOW,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct ``into`` of what they share with the benchmark.

    ``n_words`` counts the document's words, ``spans`` are the merged runs of
    words inside occurrences, and ``items`` the sorted ids of the items found.
    A null or empty text has no words and no spans; an item without words is
    never found; a null item id is read as an empty id; equal items count once
    per id.  Benchmark text beyond ``pass_bytes`` is searched in further
    passes, so the tables that are sent to the executors stay bounded.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                              F.col(item_text).alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    before = None
    for part in range(passes):
        chosen = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part)
        searches = spark.sparkContext.broadcast(build_searches([tuple(r) for r in chosen.collect()], window))
        docs = append_struct(docs, f"{into}_{part}", FIELDS, lambda held=searches, old=before: _searcher(held.value, text, old))
        if before:
            docs = materialize(docs.drop(before), "passages")
        before = f"{into}_{part}"
    return docs.drop(into).withColumnRenamed(before, into)


def _searcher(searches: list[PassageSearch], text: str, before: str | None):
    def search(batch):
        out = {"n_words": [], "spans": [], "items": []}
        earlier = batch.column(before).to_pylist() if before else None
        for row, value in enumerate(texts(batch, text)):
            words = split_words(value.as_py())
            found = [hit for search in searches for hit in search.find(words)]
            spans, items = [(a, b) for a, b, _ in found], {i for *_, some in found for i in some}
            if earlier:
                spans += [(s["start"], s["end"]) for s in earlier[row]["spans"]]
                items |= set(earlier[row]["items"])
            out["n_words"].append(len(words))
            out["spans"].append(merge_spans(spans))
            out["items"].append(sorted(items))
        return out

    return search


def merge_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching spans as one, in order."""
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged
