"""Global ranks and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
Here rows are range-partitioned on the ordering, numbered inside each
partition, and shifted by the row counts of the earlier partitions (a table
with one row per partition, so its broadcast is bounded by the partition
count).  The numbered data is checkpointed so both uses see the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in the total order ``order`` (give a total order)."""
    n = _partitions(df, partitions)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_off")
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_off", "_mid")
    )


def running_sums(
    df: DataFrame,
    order: list[Column],
    sum_cols: list[str],
    group_cols: list[str] | None = None,
    suffix: str = "_cum",
    partitions: int | None = None,
    max_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Inclusive running sums of ``sum_cols``, and maxima of ``max_cols``, in ``order`` within each group.

    ``order`` must start with the group columns when groups are given.  Each
    range partition is summed locally (a window over that partition's rows
    only) and offset by the totals of the same group in earlier partitions.
    """
    group_cols = group_cols or []
    n = _partitions(df, partitions)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered).withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    local_w = (
        Window.partitionBy("_pid", *group_cols).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    )
    folds = {c: F.sum for c in sum_cols} | {c: F.max for c in max_cols}
    local = numbered
    for c, fold in folds.items():
        local = local.withColumn(c + "_local", fold(c).over(local_w))
    part_totals = numbered.groupBy("_pid", *group_cols).agg(*[fold(c).alias(c + "_part") for c, fold in folds.items()])
    off_w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals
    for c, fold in folds.items():
        offsets = offsets.withColumn(c + "_off", fold(c + "_part").over(off_w))
    # Only the first group of a partition can have begun before it: at most one row for each partition.
    offsets = offsets.withColumn("_earlier", F.count(F.lit(1)).over(off_w)).where("_earlier > 0")
    offsets = offsets.select("_pid", *group_cols, *[c + "_off" for c in folds])
    joined = local.join(F.broadcast(offsets), ["_pid", *group_cols], "left")
    for c in sum_cols:
        joined = joined.withColumn(c + suffix, F.col(c + "_local") + F.coalesce(c + "_off", F.lit(0)))
    for c in max_cols:
        joined = joined.withColumn(c + suffix, F.greatest(c + "_local", c + "_off"))
    return joined.drop("_pid", "_mid", *[c + "_local" for c in folds], *[c + "_off" for c in folds])


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k, for a fixed small ``k``.

    ``orderBy().limit()`` plans as a per-partition top-k merged in one task,
    which is bounded by ``k`` times the partition count.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_quantiles(
    df: DataFrame, value_col: str, group_cols: list[str], probs: list[float], partitions: int | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position p x (n - 1), 0-based), per group, without gathering a group in one task.

    Equal values are counted first, so a value that most rows have is one entry.  A running sum over
    the entries in (group, value) order gives the global position of each; the positions
    asked for are put into the same order, and each takes the last entry before it.  Returns one row
    per group with ``n`` and a ``q`` array aligned with ``probs``.  Null values are ignored.
    """
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    entries = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    order = [*[F.col(g).asc_nulls_first() for g in group_cols], F.col("_v").asc()]
    placed = running_sums(entries, order, ["_c"], partitions=partitions).withColumn("_at", F.col("_c_cum") - F.col("_c"))
    placed = cut_lineage(placed.select(*group_cols, "_v", "_c", "_at"))
    groups = placed.groupBy(*group_cols).agg(F.sum("_c").alias("n"), F.min("_at").alias("_first"))
    asked = groups.select(*group_cols, "n", "_first", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
    place = F.col("_p") * (F.col("n") - 1)
    asked = asked.withColumn("_frac", place - F.floor(place)).select(
        F.explode(F.array(F.col("_first") + F.floor(place), F.col("_first") + F.ceil(place))).alias("_at"),
        F.struct(*group_cols, "n", "_i", "_frac").alias("_ask"),
    )
    value = F.struct("_at", "_v")
    both = asked.withColumn("_entry", F.lit(None).cast("struct<_at:bigint,_v:double>")).unionByName(
        placed.select("_at", value.alias("_entry")), allowMissingColumns=True
    )
    # Entries come before the positions that are equal to theirs.
    found = running_sums(both, [F.asc("_at"), F.isnotnull("_ask").asc()], [], partitions=partitions, max_cols=("_entry",))
    found = found.where("_ask IS NOT NULL").select("_ask.*", F.col("_entry_cum._v").alias("_v"))
    # The value below and the value above; where the position is whole, both are the same.
    low, high = F.min("_v"), F.max("_v")
    per = found.groupBy(*group_cols, "n", "_i", "_frac").agg((low + F.col("_frac") * (high - low)).alias("_q"))
    return per.groupBy(*group_cols, "n").agg(
        F.array_sort(F.collect_list(F.struct("_i", "_q"))).alias("_qs")
    ).select(*group_cols, "n", F.transform("_qs", lambda s: s["_q"]).alias("q"))
