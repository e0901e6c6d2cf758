"""Two-sample tests from distributed aggregates.

Rows are reduced by Spark to a handful of numbers (per-class moments, or a
contingency table bounded by the number of levels); the test statistics and
p-values are then computed from those numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import special
from viewcast.operators.joins import join_group_stats
from viewcast.operators.ranking import running_sums


def welch_t(m1: float, v1: float, n1: int, m0: float, v0: float, n0: int) -> tuple[float | None, float | None, float | None]:
    """Welch's t for mean1 - mean0 with Satterthwaite df and a two-sided p."""
    if n1 is None or n0 is None or n1 < 2 or n0 < 2:
        return None, None, None
    a, b = v1 / n1, v0 / n0
    se2 = a + b
    if se2 <= 0:
        return None, None, None
    t = (m1 - m0) / math.sqrt(se2)
    df = se2 * se2 / (a * a / (n1 - 1) + b * b / (n0 - 1))
    return t, df, special.t_two_sided_p(t, df)


def chi2_independence(table: list[list[float]]) -> tuple[float, int, float] | None:
    """Chi-square test of independence; Yates-corrected when df = 1.

    Returns None when the table has a single row or column.
    """
    rows = [r for r in table]
    if len(rows) < 2 or len(rows[0]) < 2:
        return None
    n = sum(sum(r) for r in rows)
    row_tot = [sum(r) for r in rows]
    col_tot = [sum(r[j] for r in rows) for j in range(len(rows[0]))]
    dof = (len(rows) - 1) * (len(rows[0]) - 1)
    chi2 = 0.0
    for i, r in enumerate(rows):
        for j, o in enumerate(r):
            e = row_tot[i] * col_tot[j] / n
            if e == 0:
                continue
            d = abs(o - e)
            if dof == 1:
                d -= min(0.5, d)
            chi2 += d * d / e
    return chi2, dof, special.chi2_sf(chi2, dof)


def adjust_p_values(tests: DataFrame, p: str, key: str) -> DataFrame:
    """Add ``q_value``: the Benjamini-Hochberg adjusted value of column ``p``, null where ``p`` is null.

    With m tests, q is the smallest ``p' * m / (tests with at most p')`` over all ``p' >= p``.  Equal p-values
    are counted first; both sums run over ranges of p-values.  ``key`` tells the tests apart.
    """
    levels = tests.where(F.col(p).isNotNull()).groupBy(p).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sums(levels, [F.asc(p)], ["_n"])
    m = levels.agg(F.sum("_n")).first()[0] or 0
    ranked = ranked.select(p, "_n", (-F.col(p) * m / F.col("_n_cum")).alias("_q"))
    lowest = running_sums(ranked, [F.desc(p)], [], max_cols=("_q",)).select(p, "_n", (-F.col("_q_cum")).alias("q_value"))
    return join_group_stats(tests, lowest, p, F.xxhash64(key)).drop("_n")
