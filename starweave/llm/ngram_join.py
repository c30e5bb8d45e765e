"""Near-duplicate texts by a set-similarity join on word n-grams.

A text is the set of its distinct n-grams, ordered from rare to frequent by a
sketch of their counts over all texts.  Two sets that are similar enough share
an n-gram among the first few of each (their prefixes), so texts are joined on
prefix n-grams only.  Length and positional filters and the number of shared
prefix n-grams leave few candidates.  Prefixes are a little longer than needed,
so that similar texts share several n-grams there, and a common phrase or two
doesn't make candidates.  Texts connected by candidates form a neighbourhood, in
which a suffix filter follows and each pair is verified once.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starweave.llm.batches import text_blocks, texts
from starweave.llm.components import connected_components
from starweave.llm.hashing import SpanHash, mix, powers, word_spans
from starweave.operators.stage import materialize

NGRAM, PERCENT = 5, 75
#: Counters of the frequency sketch, and the parts in which it is added up.
COUNTERS, PARTS = 1 << 22, 64
_PART = COUNTERS // PARTS
_LOW = np.uint64((1 << 56) - 1)
#: Level (8 per doubling of the count) from which an n-gram's rows go to several tasks.
CROWDED = 8 * 20
#: Texts that share a prefix n-gram up to which it is joined pair by pair; more are joined to one of them.
PAIRWISE = 16
#: Bytes of n-gram sets that one side of a comparison holds.
BLOCK_BYTES = 4 << 20


def ngram_sets(array: pa.Array, ngram: int = NGRAM):
    """Sorted 64-bit hashes of each text's distinct word n-grams; A-Z count as a-z.

    A text with fewer words is one n-gram; one without words has none.
    """
    steps = powers(0x5851F42D4C957F2D, ngram + 1)[1:]
    for _, _, data, offsets in text_blocks(array):
        starts, ends, places = word_spans(data, offsets)
        word = SpanHash(data)(starts, ends)
        total = np.zeros(len(word), np.uint64)
        for k in range(ngram):
            total[:len(word) - k] += word[k:] * steps[k]
        hashed = mix(total)
        for a, b in zip(places[:-1].tolist(), places[1:].tolist()):
            if b - a >= ngram:
                yield np.unique(hashed[a:b - ngram + 1])
            else:
                yield mix(np.array([np.sum(word[a:b] * steps[:b - a])], np.uint64)) if b > a else np.zeros(0, np.uint64)


def _key(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([found.sum(dtype=np.uint64)]))[0].astype(np.int64))


def _named(docs: DataFrame, identity: str, text: str) -> DataFrame:
    """Id, hash of the text, and text; id and hash name a text even where ids repeat or are null."""
    return docs.select(F.col(identity).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))


def _scan(docs: DataFrame, identity: str, text: str, ngram: int) -> DataFrame:
    """Id, text hash, set key and set size of each text; and rows with parts of each task's n-gram counts."""
    names = ["id", "print", "key", "size", "part", "counts"]
    kind = StructType([StructField("id", docs.schema[identity].dataType)])
    for name, of in (("print", "long"), ("key", "long"), ("size", "long"), ("part", "integer"), ("counts", "binary")):
        kind = kind.add(name, of)

    def run(batches):
        counts, filled = np.zeros(COUNTERS, np.uint32), False
        for batch in batches:
            keys, sizes = [], []
            for found in ngram_sets(texts(batch, "text"), ngram):
                keys.append(_key(found))
                sizes.append(len(found))
                np.add.at(counts, (found >> np.uint64(42)).astype(np.int64), 1)
            filled = filled or bool(keys)
            none = pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("print"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *none], names=names)
            id_type = batch.column("id").type
        for part in range(PARTS if filled else 0):
            own = zlib.compress(counts[part * _PART:(part + 1) * _PART].tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), *[pa.nulls(1, pa.int64())] * 3,
                                              pa.array([part], pa.int32()), pa.array([own], pa.binary())], names=names)

    return _named(docs, identity, text).mapInArrow(run, kind)


def _levels(scanned: DataFrame) -> np.ndarray:
    """Added-up counts as levels of one byte; always ``COUNTERS`` bytes, however large the corpus."""
    def add(batches):
        sums = defaultdict(lambda: np.zeros(_PART, np.uint64))
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] += np.frombuffer(zlib.decompress(blob.as_buffer()), np.uint32)
        for part, counts in sums.items():
            level = np.minimum(np.log2(counts + 1.0) * 8, 255).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "levels": pa.array([level.tobytes()], pa.binary())})

    parts = scanned.where("part is not null").select("part", "counts").repartition("part")
    levels = np.zeros(COUNTERS, np.uint8)
    for part, blob in parts.mapInArrow(add, "part int, levels binary").collect():
        levels[part * _PART:(part + 1) * _PART] = np.frombuffer(blob, np.uint8)
    return levels


def _rare_first(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set as sorted tokens whose highest byte is the n-gram's frequency level."""
    return np.sort((levels[(found >> np.uint64(42)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found & _LOW))


def _prefix(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def _spare(size: int, percent: int) -> int:
    """N-grams by which a joined prefix is longer; similar texts share more than the smaller one's number."""
    return min(2 + size // 64, -(-percent * size // 100) - 1)


def _postings(docs: DataFrame, levels, text: str, ngram: int, percent: int) -> DataFrame:
    """A row per text and prefix n-gram: token, salt, key, and the set's size and the token's place in it.

    Equal sets of one task appear once.
    """
    def run(batches):
        seen = set()
        for batch in batches:
            tokens, keys, places = [], [], []
            for found in ngram_sets(texts(batch, text), ngram):
                key = _key(found)
                if len(found) and key not in seen:
                    seen.add(key)
                    first = _rare_first(found, levels.value)[:_prefix(len(found), percent) + _spare(len(found), percent)]
                    tokens.append(first)
                    keys.append(key)
                    places.append(np.arange(len(first)) + (len(found) << 32))
            if tokens:
                token, key = np.concatenate(tokens), np.repeat(np.array(keys, np.int64), [len(x) for x in tokens])
                spread = np.maximum((token >> np.uint64(56)).astype(np.int64) - CROWDED, 0) // 8
                yield pa.RecordBatch.from_pydict({"token": token.view(np.int64), "salt": (key & ((1 << spread) - 1)).astype(np.int32),
                                                  "key": key, "at": np.concatenate(places)})

    return docs.select(text).mapInArrow(run, "token bigint, salt int, key bigint, at bigint")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect any two texts whose sets may be similar enough.

    A text with no more frequent prefix n-grams than ``_spare`` allows shares a
    rare one with every similar text.  Other texts are also connected to a hub of
    each frequent n-gram.  Pairs are joined on all rare prefix n-grams they share;
    their number, the frequent ones that ``_spare`` allows, and what can follow
    the last of them or the prefixes bound the overlap.
    """
    tokens = shared.groupBy("token").agg(F.count("*").alias("texts"))
    rows = materialize(shared.join(tokens, "token").select(
        "token", "key", "texts", F.shiftright("at", 32).alias("n"), F.col("at").bitwiseAND((1 << 32) - 1).alias("place")), "prefixes")
    frequent = rows.where(F.col("texts") > PAIRWISE)
    spare = lambda size: F.least(2 + F.floor(size / 64), F.ceil(percent * size / 100) - 1)
    least_partner = F.ceil(percent * F.col("n") / 100)
    full = frequent.groupBy("key").agg(F.count("*").alias("frequent"), F.first("n").alias("n")).where(
        F.col("frequent") > spare(least_partner)).select("key")
    crowd = materialize(frequent.join(full, "key").select("token", "key"), "frequent-prefixes")
    hubs = crowd.join(crowd.groupBy("token").agg(F.min("key").alias("b")), "token").select(F.col("key").alias("a"), "b")
    few = rows.where(F.col("texts") <= PAIRWISE)
    x = few.select("token", F.col("key").alias("a"), F.col("n").alias("n"), F.col("place").alias("i"))
    y = few.select("token", F.col("key").alias("b"), F.col("n").alias("m"), F.col("place").alias("j"))
    least = F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))
    similar = (F.col("a") < F.col("b")) & (100 * F.col("m") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("m"))
    reaches = F.least("i", "j") + F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) >= least
    pairs = x.join(y, (x["token"] == y["token"]) & similar & reaches).groupBy("a", "b").agg(
        F.count("*").alias("both"), F.first("n").alias("n"), F.first("m").alias("m"), F.max("i").alias("i"), F.max("j").alias("j"))
    # A longer prefix leaves as many fewer n-grams after it as frequent ones may be shared.
    after = F.ceil(percent * F.greatest("n", "m") / 100) - 1
    after_last = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) - 1 + spare(F.least("n", "m"))
    return pairs.where(F.col("both") + F.least(after, after_last) >= least).select("a", "b").union(hubs)


def similar_pairs(keys: np.ndarray, sets: list[np.ndarray], block: np.ndarray, percent: int = PERCENT):
    """Links that connect all texts of similar sets, comparing each pair of different ``block`` values once.

    Texts that are already connected aren't compared again.  If all blocks are
    equal, all pairs are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    root, links, part = list(range(len(sets))), [], block.tolist()
    across = len(set(part)) > 1
    # Texts and places of each prefix token, by the component and block the texts had when they came.
    index = defaultdict(lambda: defaultdict(list))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    def similar(own: np.ndarray, other: np.ndarray, least: int) -> bool:
        n, m = len(own), len(other)
        below = int(np.searchsorted(other, own[n // 2]))
        if min(below, n // 2) + min(m - below, n - n // 2) < least:
            return False
        both = int((own[np.minimum(np.searchsorted(own, other), n - 1)] == other).sum())
        return 100 * both >= percent * (n + m - both)

    for x in order.tolist():
        own, n = sets[x], len(sets[x])
        prefix, tried = own[:_prefix(n, percent)].tolist(), set()
        for place, token in enumerate(prefix):
            for (component, theirs), group in index[token].items():
                if across and theirs == part[x] or top(component) == top(x):
                    continue
                for y, there in reversed(group):
                    m = len(sets[y])
                    if 100 * m < percent * n:
                        break  # Those before are shorter still.
                    least = -(-percent * (n + m) // (100 + percent))
                    if y in tried or min(place, there) + min(n - place, m - there) < least:
                        continue
                    tried.add(y)
                    if similar(own, sets[y], least):
                        links.append((int(keys[x]), int(keys[y])))
                        root[top(x)] = top(y)
                        break
        for place, token in enumerate(prefix):
            index[token][top(x), part[x]].append((x, place))
    return links


def near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text", ngram: int = NGRAM,
                    percent: int = PERCENT) -> DataFrame:
    """``identity``, n_shingles and component_id of every row of ``docs``.

    Texts are linked when their sets' Jaccard similarity is ``percent`` or
    more; component_id is the smallest id that links lead to.  Null, empty and
    blank texts have no n-grams and no links.  Equal texts are always linked.
    Ids may repeat or be null: each row is linked by its own text, and
    component_id is null only where no linked row has an id.
    """
    spark = docs.sparkSession
    scanned = materialize(_scan(docs, identity, text, ngram), "ngram-counts")
    members = scanned.where("part is null").select("id", "print", "key", "size")
    levels = spark.sparkContext.broadcast(_levels(scanned))
    token = Window.partitionBy("token", "salt")
    shared = (_postings(docs, levels, text, ngram, percent)
              .withColumns({"first": F.min("key").over(token), "last": F.max("key").over(token)})
              .where((F.col("first") != F.col("last")) | (F.shiftrightunsigned("token", 56) >= CROWDED + 8))
              .groupBy("token", "salt", "key").agg(F.first("at").alias("at")))
    shared = materialize(shared.select("token", "key", "at"), "shared-ngrams")
    near = connected_components(_candidates(shared, percent))
    links = _verify(docs, members, near, levels, identity, text, ngram, percent)
    roots = connected_components(links)
    placed = members.join(roots, members["key"] == roots["node"], "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("root", "key")).alias("root"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(identity), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))


def _verify(docs, members, near, levels, identity, text, ngram, percent) -> DataFrame:
    """Links between the texts of each neighbourhood; large ones are compared block by block."""
    chosen = (members.where("size > 0").groupBy("key").agg(F.min(F.struct("print", "id")).alias("one"), F.first("size").alias("size"))
              .join(near, F.col("key") == near["node"]).select("key", "one", "size", F.col("root").alias("near")))
    chosen = materialize(chosen, "neighbourhoods")
    blocks = chosen.groupBy("near").agg(F.ceil(F.sum("size") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    chosen = chosen.join(blocks, "near").select("near", "key", "blocks", "one")

    def sets(batches):
        seen = set()
        for batch in batches:
            # Repeated rows have one id and one text; the first of them is enough.
            new = [not (key in seen or seen.add(key)) for key in batch.column("key").to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            found = [_rare_first(s, levels.value).tobytes() for s in ngram_sets(texts(batch, "text"), ngram)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], names=["near", "key", "blocks", "tokens"])

    # The chosen ids grow with the texts, so this join is a shuffled one at every size.
    named = _named(docs, identity, text)
    same = (named["print"] == chosen["one.print"]) & named["id"].eqNullSafe(chosen["one.id"])
    rows = named.join(chosen.hint("merge"), same).select("near", "key", "blocks", "text")
    rows = rows.mapInArrow(sets, "near bigint, key bigint, blocks int, tokens binary")
    own = F.pmod(F.xxhash64("key"), F.col("blocks").cast("bigint")).cast("int")
    # Every two blocks meet once; a block meets itself together with no other.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j")))
    rows = rows.withColumn("block", own).withColumn("meet", F.explode(meets)).select(
        "near", "meet.i", "meet.j", "key", "block", "tokens")

    def compare(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")]
        links = similar_pairs(table.column("key").to_numpy(), found, table.column("block").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("near", "i", "j").applyInArrow(compare, StructType([StructField("a", LongType()), StructField("b", LongType())]))
