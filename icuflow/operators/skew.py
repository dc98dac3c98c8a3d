"""Splitting hot join keys across tasks.

One patient or admission can hold a large share of all labs. In a join on
such a key, every row of the key would land in one task. ``salted_join``
first counts rows per key of the large side (a group-by that Spark combines
map-side) and keeps the keys holding more than ``rows_per_task`` rows, each
with a number of buckets proportional to its size. Rows of the large side
are spread over their key's buckets by a hash of columns that vary within
the key; rows of the small side are copied once per bucket of their key, so
every pair still meets exactly once. Keys below the limit keep one bucket
and join as before.

The hot-key table has at most (large-side rows / rows_per_task) rows, a
bound that holds by construction, so it is broadcast. A limit of 0 or less
turns the splitting off (a plain join, leaving skew to adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_KEY = "spark.icuflow.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
SALT = "_salt"
_BUCKETS = "_buckets"


def rows_per_task(df: DataFrame) -> int:
    """The per-task row limit: the session's ``spark.icuflow.skew.rowsPerTask`` or the default."""
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def hot_key_buckets(large: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keys of ``large`` holding more than ``limit`` rows, with their bucket counts."""
    counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > limit).select(
        *keys, F.ceil(F.col("_rows") / F.lit(limit)).cast("int").alias(_BUCKETS)
    )


def spread(large: DataFrame, hot: DataFrame, keys: list[str], by: list[Column]) -> DataFrame:
    """Adds ``_salt``: a bucket of the row's key chosen by hashing ``by`` (0 for other keys)."""
    tagged = large.join(F.broadcast(hot), keys, "left")
    salt = F.when(F.col(_BUCKETS).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*by), F.col(_BUCKETS)))
    return tagged.withColumn(SALT, salt.cast("int")).drop(_BUCKETS)


def replicate(small: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_salt``: one copy of each row per bucket of its key (one copy, salt 0, for other keys)."""
    tagged = small.join(F.broadcast(hot), keys, "left")
    buckets = F.coalesce(F.col(_BUCKETS), F.lit(1))
    return tagged.withColumn(SALT, F.explode(F.sequence(F.lit(0), buckets - 1))).drop(_BUCKETS)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
    condition: Column | None = None,
    small_keys: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Equi join of ``large`` and ``small`` on ``keys`` that splits hot keys of ``large``.

    ``small_keys`` names the small side's key columns when they differ (they
    are matched position by position). ``condition`` is an extra join
    predicate over both sides, such as a time window. ``how`` is 'inner' or
    'left' (keeping every row of ``large``). The result carries both sides'
    columns without the salt.
    """
    limit = rows_per_task(large) if limit is None else limit
    small_keys = small_keys or keys
    if limit <= 0:
        cond = None
        for k, sk in zip(keys, small_keys):
            eq = large[k] == small[sk]
            cond = eq if cond is None else cond & eq
        if condition is not None:
            cond = cond & condition
        return large.join(small, cond, how)
    hot = hot_key_buckets(large, keys, limit)
    big = spread(large, hot, keys, [F.col(c) for c in spread_by])
    hot_small = hot.select(*[F.col(k).alias(sk) for k, sk in zip(keys, small_keys)], _BUCKETS)
    other = replicate(small, hot_small, small_keys).withColumnRenamed(SALT, "_small_salt")
    cond = F.col(SALT) == F.col("_small_salt")
    for k, sk in zip(keys, small_keys):
        cond = cond & (big[k] == other[sk])
    if condition is not None:
        cond = cond & condition
    return big.join(other, cond, how).drop(SALT, "_small_salt")
