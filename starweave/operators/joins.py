"""Key joins: size-proven broadcasts, skew-safe fact-to-dimension joins with
salted hot keys, surrogate-key lookups, role-playing dimensions, insert-if-absent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every task, in rows and in bytes
# of its values.  Above either bound the join is shuffled instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

_FIXED_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4}


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes of the values of ``df``, measured in one aggregate pass.

    Text and binary values count their encoded length; other values their
    fixed width (8 bytes when wider types are not listed).
    """
    widths = []
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        if kind in ("string", "binary"):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(_FIXED_WIDTH.get(kind, 8)))
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return int(rows), int(size)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when a measured size proves ``df`` small enough to broadcast."""
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the rows and bytes; otherwise return ``df``.

    Use on dimensions that are already materialised, so the measuring pass
    reads a small stored table.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def lookup_surrogate_key(rows: DataFrame, dim: DataFrame, business_key: str, sk: str,
                         out: str | None = None, rows_key: str | None = None,
                         on_miss: str = "error", broadcast: bool = False) -> DataFrame:
    """Attach the lowest surrogate key of each business key; never adds rows.

    ``on_miss='error'`` stops the job when a non-null key has no member.
    """
    out = out or sk
    rows_key = rows_key or business_key
    keys = dim.groupBy(business_key).agg(F.min(sk).alias(out))
    if rows_key != business_key:
        keys = keys.withColumnRenamed(business_key, rows_key)
    if broadcast:
        keys = broadcast_if_small(keys)
    joined = rows.join(keys, rows_key, "left")
    return require_member(joined, rows_key, out) if on_miss == "error" else joined


def require_member(joined: DataFrame, key: str, sk: str) -> DataFrame:
    """The rows of a left join, or an error when a non-null ``key`` found no ``sk``.

    The check sits in a filter so the optimizer cannot prune it away.
    """
    miss = F.col(sk).isNull() & F.col(key).isNotNull()
    check = F.when(miss, F.raise_error(F.concat(
        F.lit(f"no {sk} for {key} "), F.col(key).cast("string")))).otherwise(F.lit(True))
    return joined.where(check.cast("boolean"))


def join_role(rows: DataFrame, dim: DataFrame, dim_key: str, dim_value: str,
              rows_key: str, out: str) -> DataFrame:
    """Resolve one role of a role-playing dimension (left join, one match per key)."""
    role = dim.select(F.col(dim_key).alias(rows_key), F.col(dim_value).alias(out))
    return rows.join(role, rows_key, "left")


def insert_if_absent(new: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key the target lacks (a left anti join)."""
    return new.join(target.select(*keys).distinct(), keys, "left_anti")


# How many of the most frequent keys are treated as hot, and how many rows of
# one key a task should get: a hot key is spread over as many tasks as it needs.
HOT_KEYS = 64
ROWS_PER_SALT = 1_000_000


def hot_keys(df: DataFrame, keys: str | list[str], limit: int = HOT_KEYS) -> DataFrame:
    """The ``limit`` most frequent key values of ``df`` and the ``_sw_salts`` tasks each needs (at most ``limit`` rows).

    Counting is a partial-then-final aggregate, so even a key holding a third
    of the rows is counted on the map side; the top-k keeps ``limit`` rows per
    task and merges them.
    """
    on = [keys] if isinstance(keys, str) else list(keys)
    counts = df.where(F.greatest(*[F.col(k).isNotNull() for k in on]) if len(on) > 1
                      else F.col(on[0]).isNotNull()).groupBy(*on).agg(F.count(F.lit(1)).alias("_sw_n"))
    return counts.orderBy(F.col("_sw_n").desc(), *on).limit(limit).select(
        *on, F.ceil(F.col("_sw_n") / ROWS_PER_SALT).cast("int").alias("_sw_salts"))


def salted_join(large: DataFrame, keyed: DataFrame, keys: str | list[str], hot: DataFrame,
                how: str = "inner", salts: int | None = None) -> DataFrame:
    """Join ``large`` to ``keyed`` (few rows per key), spreading each hot key over several tasks.

    ``hot`` comes from ``hot_keys``, which derives the number of tasks from a
    key's counted rows; ``salts`` sets one number for all.

    Rows of ``large`` whose key is in ``hot`` get a salt from a hash of the
    whole row (deterministic, so a retried task salts the same way); the
    partner rows of hot keys are repeated once per salt value.  Other keys
    keep salt 0.  The hot list is broadcast: it has at most as many rows as
    it was built with, whatever the data size.
    """
    on = [keys] if isinstance(keys, str) else list(keys)
    flag = F.broadcast(hot.select(*on, (F.lit(salts) if salts else F.col("_sw_salts")).alias("_sw_hot")))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted = (large.join(flag, on, "left")
              .withColumn("_sw_salt", F.coalesce(F.pmod(row_hash, F.col("_sw_hot")), F.lit(0)))
              .drop("_sw_hot"))
    spread = (keyed.join(flag, on, "left")
              .withColumn("_sw_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_sw_hot", F.lit(1)) - 1)))
              .drop("_sw_hot"))
    return salted.join(spread, on + ["_sw_salt"], how).drop("_sw_salt")


def skew_aware_join(large: DataFrame, keyed: DataFrame, keys: str | list[str], how: str = "inner",
                    limit: int = HOT_KEYS, salts: int | None = None) -> DataFrame:
    """``salted_join`` with the hot keys taken from ``large`` itself."""
    return salted_join(large, keyed, keys, hot_keys(large, keys, limit), how, salts)


def join_dimension(large: DataFrame, keyed: DataFrame, keys: str | list[str], how: str = "inner",
                   hot: DataFrame | None = None, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a fact-sized side to a dimension-sized side with one row per key.

    When a measured size proves the keyed side small it is broadcast, and a
    hot key costs nothing extra (every task probes its own copy).  Beyond
    that bound the join is shuffled with the hot keys salted (``hot``
    defaults to the most frequent keys of ``large``).
    """
    if fits_broadcast(keyed, max_rows, max_bytes):
        return large.join(F.broadcast(keyed), keys, how)
    return salted_join(large, keyed, keys, hot if hot is not None else hot_keys(large, keys), how)
