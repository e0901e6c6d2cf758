"""Isotonic regression over any number of points."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import cut_lineage, ship_package


def pool_violators(rows: list[int], positives: list[int]) -> list[int]:
    """Group neighbours until their shares of positives strictly rise; the first member of each one's group.

    Shares are compared as whole numbers, without rounding.
    """
    groups: list[tuple[int, int, int]] = []
    for i, (n, p) in enumerate(zip(rows, positives)):
        while groups and groups[-1][2] * n >= p * groups[-1][1]:
            i, more, other = groups.pop()
            n, p = n + more, p + other
        groups.append((i, n, p))
    starts = [g[0] for g in groups] + [len(rows)]
    return [a for a, b in zip(starts, starts[1:]) for _ in range(b - a)]


def isotonic(points: DataFrame, group: str, value: str) -> DataFrame:
    """``points`` with ``calibrated``, the non-decreasing function of ``value`` nearest to their shares.

    ``points`` has one row for each ``group`` and ``value``, with ``rows`` and ``positives``.

    Neighbours that belong together are pooled within ranges of values first, in any number of tasks.  What
    is pooled once stays together, so the pools of all ranges are pooled again by group.  Their
    shares rise within a range, and as rising shares need ever larger counts, n rows leave at most
    about n to the power of 2/3 pools for each range, however many points there are.
    """
    ship_package(points.sparkSession)
    order = [group, value]

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = list(batches)
        for _, part in pd.concat(own).groupby(group, sort=False, dropna=False) if own else ():
            first = pool_violators(part["rows"].tolist(), part["positives"].tolist())
            yield part.assign(pool=part[value].to_numpy()[first])

    def across(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pool")
        first = pool_violators(part["rows"].tolist(), part["positives"].tolist())
        sums = part.groupby(pd.Series(first, index=part.index))[["rows", "positives"]].transform("sum")
        return part[[group, "pool"]].assign(calibrated=sums["positives"] / sums["rows"])

    fields = {f.name: f.dataType.simpleString() for f in points.schema.fields}
    schema = ", ".join(f"`{c}` {t}" for c, t in fields.items())
    tasks = max(1, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = points.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    pooled = cut_lineage(ranges.mapInPandas(within, f"{schema}, pool {fields[value]}"))
    pools = pooled.groupBy(group, "pool").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    levels = pools.groupBy(group).applyInPandas(across, f"`{group}` {fields[group]}, pool {fields[value]}, calibrated double")
    return pooled.join(levels, [group, "pool"]).select(*points.columns, "calibrated")
