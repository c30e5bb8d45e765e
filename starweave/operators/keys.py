"""Dense, repeatable surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task,
and ``monotonically_increasing_id()`` leaves gaps.  Instead the rows are
range-partitioned and sorted on the requested order, stored once as Parquet in
the shared checkpoint folder together with their (partition, position) id
(range bounds come from sampling, so the layout must not be recomputed), and
numbered as

    key = rows in earlier partitions + position inside the partition + 1.

The per-partition counts form a table with one row per partition, so the
broadcast that carries the offsets is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.stage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row index


def with_dense_key(df: DataFrame, key: str, order: list[Column | str],
                   num_partitions: int | None = None, key_type: str = "bigint") -> DataFrame:
    """Append ``key`` numbering the rows 1..n in the given total order.

    ``order`` columns sort ascending with nulls first unless given as sort
    expressions.  Rows that tie on the whole order must be interchangeable
    (exact repeats); any other tie gets an arbitrary but stable order.
    """
    # The input position breaks ties, so a group of identical rows (a third of
    # the data, say) is cut across several range partitions, not one task.
    sort_cols = [c if not isinstance(c, str) else F.col(c).asc_nulls_first() for c in order]
    sort_cols.append(F.col("_sw_tie").asc())
    source = df.withColumn("_sw_tie", F.monotonically_increasing_id())
    # Without an explicit count, adaptive execution sizes the range partitions
    # (merging neighbours keeps the global order).  The row id records
    # (partition, position) of the sorted layout; storing it makes the
    # numbering independent of any later recomputation.
    ranged = (source.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else source.repartitionByRange(*sort_cols))
    laid_out = (ranged.sortWithinPartitions(*sort_cols).drop("_sw_tie")
                .withColumn("_sw_mid", F.monotonically_increasing_id()))
    stored = materialize(laid_out, "keys")
    tagged = stored.withColumns({
        "_sw_part": F.shiftright(F.col("_sw_mid"), _LOCAL_BITS),
        "_sw_pos": F.col("_sw_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    # Reads only the id column of the stored table.
    counts = tagged.groupBy("_sw_part").agg(F.count(F.lit(1)).alias("_sw_n"))
    # One row per partition: the running total is small by construction.
    running = Window.orderBy("_sw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_sw_part", F.coalesce(F.sum("_sw_n").over(running), F.lit(0)).alias("_sw_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_sw_part")
    out = numbered.withColumn(key, (F.col("_sw_offset") + F.col("_sw_pos") + 1).cast(key_type))
    return out.drop("_sw_mid", "_sw_part", "_sw_pos", "_sw_offset")


def rank_rows(df: DataFrame, key: str, order: list[Column | str], key_type: str = "int") -> DataFrame:
    """Number rows 1..n by ``order`` (a dense ``row_number`` that scales)."""
    return with_dense_key(df, key, order, key_type=key_type)
