"""Pack documents into fixed-length token sequences by best fit over a length histogram.

Only the histogram of piece lengths, at most ``capacity`` rows, reaches the
driver.  Best fit decreasing runs over its counts and gives runs of slots:
the pieces of one length whose ranks fall in a run go to consecutive sequences
at one offset.  Pieces then take their slots by joining on length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.llm.batches import texts
from starweave.llm.tokens import shared_encoder
from starweave.operators.stage import materialize

CAPACITY = 1024
END_OF_TEXT = 2
#: Documents whose pieces one step makes; a whole Arrow batch has many more.
STEP = 128


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but perhaps the first."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def tokenize(docs: DataFrame, ranks: str, text: str = "text", capacity: int = CAPACITY,
             end: int = END_OF_TEXT, keep_ids: bool = True) -> DataFrame:
    """One row per piece: the other columns of ``docs``, then piece, start, length,
    ids_crc32, ids (if ``keep_ids``), and the piece's task and rank within it.

    A null text is read as empty; an empty text is one piece of the end id alone.
    """
    made = "piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, rank bigint"
    names = [c.split()[0] for c in made.split(", ")]
    docs = docs.drop(*(n for n in names if n != text))
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = StructType([*kept, *docs.sparkSession.createDataFrame([], made).schema.fields])
    arrow = to_arrow_schema(schema)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, ranks_used = shared_encoder(ranks), TaskContext.get().partitionId(), defaultdict(int)
        for batch in (whole.slice(at, STEP) for whole in found for at in range(0, whole.num_rows, STEP)):
            rows, out = [], {n: [] for n in names}
            for row, value in enumerate(texts(batch, text)):
                ids = encoder.encode(value.as_py())
                ids.append(end)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start:start + length].tobytes()
                    rows.append(row)
                    for name, item in zip(names, (piece, start, length, zlib.crc32(part),
                                                  part if keep_ids else None, task, ranks_used[length])):
                        out[name].append(item)
                    ranks_used[length] += 1
            others = batch.select([f.name for f in kept]).take(pa.array(rows, pa.int64())).columns if kept else []
            made_here = [pa.array(out[n], arrow.field(len(kept) + i).type) for i, n in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*others, *made_here], schema=arrow)

    pieces = docs.mapInArrow(run, schema)
    return pieces if keep_ids else pieces.drop("ids")


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing over length counts.

    Returns runs (length, first rank, count, first sequence, offset).  Open
    sequences with equal room are kept as ranges, so the work depends on the
    number of distinct lengths and not on the number of documents.
    """
    runs, free, rooms, opened = [], defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = free[room].pop()
                if not free[room]:
                    rooms.pop(at)
            else:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = min(room // length, left)
            used = min(number, left // each)
            for slot in range(each):
                runs.append((length, rank, used, first, capacity - room + slot * length))
                rank += used
            left -= each * used
            for rest, start, size in ((room - each * length, first, used), (room, first + used, number - used)):
                if rest and size:
                    if not free[rest]:
                        insort(rooms, rest)
                    free[rest].append((start, size))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of ``tokenize`` with ``sequence_id`` and gapless ``offset``."""
    spark = pieces.sparkSession
    stored = materialize(pieces, "pieces")
    shares = stored.groupBy("length", "task").agg(F.count("*").alias("here"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = materialize(shares.withColumn("before", F.coalesce(F.sum("here").over(before), F.lit(0))), "shares")
    counts = {r[0]: r[1] for r in shares.groupBy("length").agg(F.sum("here")).collect()}
    runs = spark.createDataFrame(plan_slots(counts, capacity),
                                 "length bigint, first bigint, slots bigint, sequence bigint, offset bigint")
    ranked = (stored.join(shares.drop("here"), ["length", "task"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task"))
    fits = (ranked["length"] == runs["length"]) & (ranked["rank"] >= runs["first"]) & (
        ranked["rank"] < runs["first"] + runs["slots"])
    # The runs are bounded by the capacity: no more than one per length and room.
    return ranked.join(F.broadcast(runs), fits).select(
        *(ranked[c] for c in ranked.columns if c not in ("rank", "sequence_id", "offset")),
        (runs["sequence"] + ranked["rank"] - runs["first"]).alias("sequence_id"), runs["offset"])
