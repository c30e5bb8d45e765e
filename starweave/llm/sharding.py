"""Even shards that keep linked rows together, by balanced label propagation.

Rows start in shards drawn by a hash.  In every round each row learns, by a
join, in which shards the rows it is linked with are, and wants to join most
of them; quotas admit only as many as a shard can hold.  Rows without links
then even out the sizes, so that row counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.joins import join_dimension
from starweave.operators.keys import with_dense_key
from starweave.operators.stage import materialize

#: Groups of linked rows whose votes are sent to every task at most (some 200 bytes each).
BROADCAST_GROUPS = 200_000
#: Parts of the hash range by which quotas are applied.
_PARTS = 1 << 20


def _of_shard(shard: str, values: list[int]) -> Column:
    """The value in the place of a shard's number."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), shard)


def _wish(pull: Column, quota: int) -> Column:
    """The shard a row wants: its own or a drawn one of the most pulling shards that together can hold its neighbours."""
    order = F.reverse(F.array_sort(F.transform(pull, lambda p, s: F.struct(p.alias("pull"), s.alias("shard")))))
    neighbours = F.aggregate(pull, F.lit(0.0), lambda total, p: total + F.floor(p))
    needed = F.least(F.size(pull), F.ceil(neighbours / quota)).cast("int")
    best = F.transform(F.slice(order, F.lit(1), needed), lambda o: o["shard"])
    drawn = F.get(best, F.pmod("draw", F.size(best)).cast("int"))
    return F.when(F.array_contains(best, F.col("shard")), F.col("shard")).otherwise(drawn)


def _propagate(rows: DataFrame, links: list[str], room: list[int], quota: int, number: int) -> tuple[DataFrame, int, list[int]]:
    """One round of moves, how many rows wanted to move, and the room it found in each shard.

    ``wish`` is null for rows without links.
    """
    shards, most = len(room), 2 * _PARTS * len(links)
    for link in links:
        # Of equal counts, shards with room go first, then those with the larger fraction, which the whole group shares.
        pull = [F.count_if(F.col("shard") == s) + (F.pmod(F.xxhash64(link, F.lit(s)), F.lit(_PARTS)) + (_PARTS if room[s] else 0)) / most
                for s in range(shards)]
        votes = rows.where(F.col(link).isNotNull()).groupBy(link).agg(F.count("*").alias("members"), F.array(*pull).alias(f"{link}_pull"))
        votes = materialize(votes.where("members > 1").drop("members"), "shard-votes")
        rows = join_dimension(rows, votes, link, "left", max_rows=BROADCAST_GROUPS)
    pulls = [F.coalesce(f"{link}_pull", F.array_repeat(F.lit(0.0), shards)) for link in links]
    pull = reduce(lambda one, two: F.zip_with(one, two, lambda x, y: x + y), pulls)
    # Each group counts the row itself; once is enough to keep two rows from trading places for ever.
    again = F.greatest(F.lit(0), reduce(lambda one, two: one + two, [F.col(f"{link}_pull").isNotNull().cast("int") for link in links]) - 1)
    pull = F.transform(pull, lambda p, s: F.when(s == F.col("shard"), p - again).otherwise(p))
    wish = F.when(F.exists(pull, lambda p: p >= 1), _wish(pull, quota))
    rows = materialize(rows.withColumn("wish", wish).drop(*[f"{link}_pull" for link in links]), "shard-wishes")
    stay, come = [0] * shards, [0] * shards
    for shard, stays, count in rows.where("wish is not null").groupBy("wish", F.col("wish") == F.col("shard")).count().collect():
        (stay if stays else come)[shard] = count
    # A part of the hash range admits as many newcomers as a shard has room for beside the linked rows that stay.
    room = [max(quota - s, 0) for s in stay]
    admitted = [min(_PARTS, free * _PARTS // c) if c else 0 for free, c in zip(room, come)]
    is_admitted = F.pmod(F.xxhash64("draw", F.lit(number)), F.lit(_PARTS)) < _of_shard("wish", admitted)
    return rows.withColumn("shard", F.when(is_admitted, F.col("wish")).otherwise(F.col("shard"))), sum(come), room


def _even_out(rows: DataFrame, links: list[str], shards: int) -> DataFrame:
    """Exact sizes and gapless slots: rows beyond a shard's quota, those without links first, fill free places elsewhere."""
    order = [F.col("shard").asc(), F.col("wish").isNull().asc(), *[F.col(link).asc() for link in links], F.col("draw").asc()]
    placed = materialize(with_dense_key(rows, "place", order), "shard-places")
    counts = dict(placed.groupBy("shard").count().collect())
    sizes = [counts.get(s, 0) for s in range(shards)]
    total = sum(sizes)
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    above = [max(n - quota, 0) for n, quota in zip(sizes, quotas)]
    slot = F.col("place") - 1 - _of_shard("shard", [sum(sizes[:s]) for s in range(shards)])
    placed = placed.withColumn("slot", slot).withColumn(
        "spare", F.col("slot") - _of_shard("shard", quotas) + _of_shard("shard", [sum(above[:s]) for s in range(shards)]))
    # Rows beyond the quotas are numbered in one sequence, of which every short shard takes the next stretch.
    shard, new_slot, taken = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for short in [s for s in range(shards) if sizes[s] < quotas[s]]:
        first, taken = taken, taken + quotas[short] - sizes[short]
        is_here = F.col("spare").between(first, taken - 1)
        shard = F.when(is_here, F.lit(short)).otherwise(shard)
        new_slot = F.when(is_here, F.col("spare") - first + sizes[short]).otherwise(new_slot)
    stays = F.col("slot") < _of_shard("shard", quotas)
    return placed.select("row", F.when(stays, F.col("shard")).otherwise(shard).cast("int").alias("shard"),
                         F.when(stays, F.col("slot")).otherwise(new_slot).cast("long").alias("slot"))


def assign_shards(rows: DataFrame, links: list[str], shards: int = 16, rounds: int = 4) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a gapless ``slot`` in it; shards differ by one row at most.

    Rows with an equal value in a column of ``links`` are linked and share a
    shard where its quota allows; a group larger than a shard fills several.
    Null links nothing.  Columns named ``shard`` or ``slot`` are replaced.
    Pass only the columns that are needed: they are moved in every round.
    """
    kept = rows.drop("shard", "slot")
    names = [f"link{i}" for i in range(len(links))]
    start = kept.select(F.struct("*").alias("row"), F.xxhash64(*kept.columns).alias("draw"), *[F.col(c).alias(n) for c, n in zip(links, names)])
    state = start.withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int"))
    state = materialize(state, "shard-start")
    quota = max(1, state.count() // shards)
    room = [quota] * shards
    for number in range(rounds):
        state, wanted, room = _propagate(state.drop("wish"), names, room, quota, number)
        if not wanted:
            break
    return _even_out(state, names, shards).select("row.*", "shard", "slot")
