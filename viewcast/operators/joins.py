"""Joins that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint a lookup table only after checking its row count.

    For the fixed lookup tables (categories, model terms) the count is a tiny
    job; a table that grows past ``max_rows`` is joined by shuffle instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    key: str,
    row_hash: Column,
    count_col: str = "_n",
    salt_buckets: int = 64,
    hot_share: float = 0.001,
) -> DataFrame:
    """Left-join per-key statistics back onto the rows of each key.

    ``stats`` has one row per key and a row count in ``count_col``.  Keys
    holding at least ``hot_share`` of all rows are *hot*: there are at most
    ``1 / hot_share`` of them, so that small key set is broadcast to tag hot
    rows without a shuffle.  Hot rows (and rows with a null key) are spread
    over ``salt_buckets`` sub-keys by ``row_hash``, and the hot keys' statistics
    are replicated once per sub-key, so no single task receives a whole hot
    key.  Cold keys join on salt 0 as usual.
    """
    total = stats.agg(F.sum(count_col)).scalar()
    hot = (
        stats.where(F.col(count_col) >= total * F.lit(hot_share))
        .select(F.col(key).alias("_hot_key"))
        .withColumn("_hot", F.lit(True))
    )
    tagged = rows.join(F.broadcast(hot), rows[key].eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    spread = F.coalesce(F.col("_hot"), F.lit(False)) | F.col(key).isNull()
    tagged = tagged.withColumn(
        "_salt", F.when(spread, F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    stats_tagged = stats.join(F.broadcast(hot), stats[key].eqNullSafe(F.col("_hot_key")), "left").drop("_hot_key")
    stats_salted = stats_tagged.withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return tagged.join(stats_salted, [key, "_salt"], "left").drop("_salt")
