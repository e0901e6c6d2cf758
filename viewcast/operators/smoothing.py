"""Savitzky-Golay smoothing of a value along a total order, without an ordered window.

A quadratic or cubic Savitzky-Golay filter of odd length ``2h + 1`` is, at an
interior point ``i``, a fixed linear combination of two window moments::

    smooth_i = (a * sum_j y_{i+j} - b * sum_j j^2 y_{i+j}) / d      (j = -h .. h)

with ``a = 3 (3h^2 + 3h - 1)``, ``b = 15`` and ``d = (2h - 1)(2h + 1)(2h + 3)``.
The moments come from running sums, so a window spanning any fraction of the
rows costs a rank, a running sum and two equi-joins on the rank, with no task
holding more than its own partition.

To keep the rounding independent of the row count, the values are centred on
their mean (the filter reproduces constants, so the mean is added back
exactly) and the running sums restart in blocks of ``B >= 2h + 1`` ranks, with
positions counted from each block's start.  A window then touches at most two
blocks: its moments are the running sum at its last rank, minus the running
sum just before its first rank, plus that earlier block's total when the two
differ, each shifted to the window centre by at most ``B + h`` ranks.  The
block totals (at most ``MAX_BLOCKS`` rows) come from one partial aggregation.

The first and last ``h`` points follow the "interp" edge rule: a polynomial of
the filter's order is least-squares fitted to the first (last) ``2h + 1``
points and evaluated there.  The fit needs ten power sums per edge, taken in
one aggregation; the 4 x 4 solve happens on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.ranking import global_rank, running_sums


def _edge_fit(ranked: DataFrame, value_col: str, n: int, w: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial coefficients (in x = 2 (r - start) / (w - 1) - 1) fitted to the first and last ``w`` ranks."""
    r = F.col("_r")
    y = F.col(value_col)
    edges = {"head": (r <= w, F.lit(1)), "tail": (r > n - w, F.lit(n - w + 1))}
    aggs = []
    for name, (inside, start) in edges.items():
        x = F.lit(2.0) * (r - start) / F.lit(w - 1) - F.lit(1.0)
        for p in range(2 * order + 1):
            aggs.append(F.sum(F.when(inside, F.pow(x, F.lit(p)))).alias(f"{name}_x{p}"))
        for p in range(order + 1):
            aggs.append(F.sum(F.when(inside, F.pow(x, F.lit(p)) * y)).alias(f"{name}_xy{p}"))
    row = ranked.agg(*aggs).first()
    out = []
    for name in edges:
        gram = np.array([[row[f"{name}_x{p + q}"] for q in range(order + 1)] for p in range(order + 1)], dtype=float)
        rhs = np.array([row[f"{name}_xy{p}"] for p in range(order + 1)], dtype=float)
        out.append(np.linalg.solve(gram, rhs))
    return out[0], out[1]


def _poly(coef: np.ndarray, x: Column) -> Column:
    acc = F.lit(float(coef[-1]))
    for c in coef[-2::-1]:
        acc = acc * x + F.lit(float(c))
    return acc


MAX_BLOCKS = 4096


def _shift(m: list[Column], d: Column) -> list[Column]:
    """Moments (sum y, sum t y, sum t^2 y) about one origin -> about an origin ``d`` units later."""
    return [m[0], m[1] - d * m[0], m[2] - F.lit(2.0) * d * m[1] + d * d * m[0]]


def savgol_smooth(
    df: DataFrame,
    order: list[Column],
    value_col: str,
    window: int,
    polyorder: int = 3,
    rank_col: str = "rank",
    out_col: str = "smooth",
) -> DataFrame:
    """Add ``rank_col`` (1-based rank in ``order``, a total order) and the smoothed ``out_col``.

    ``window`` must be odd and at most the row count; ``value_col`` must be
    non-null.  ``polyorder`` is 2 or 3 (equal at the window centre).
    """
    if window % 2 == 0 or window < 5:
        raise ValueError("window must be odd and at least 5")
    if polyorder not in (2, 3):
        raise ValueError("polyorder must be 2 or 3")
    h = window // 2
    ranked = global_rank(df, order, "_r")
    st = ranked.agg(F.count(F.lit(1)).alias("n"), F.avg(value_col).alias("mean")).first()
    n, mean = int(st["n"]), float(st["mean"] or 0.0)
    if n < window:
        raise ValueError(f"window {window} is longer than the {n} rows")
    size = max(window, -(-n // MAX_BLOCKS))
    r = F.col("_r")
    blk = F.floor((r - F.lit(1)) / F.lit(size))
    # positions in units of h, counted from the start of the row's block
    t = (r - F.lit(1) - blk * F.lit(size)) / F.lit(float(h))
    yc = F.col(value_col) - F.lit(mean)
    terms = ranked.select("_r", blk.alias("_blk"), yc.alias("_s0"), (t * yc).alias("_s1"), (t * t * yc).alias("_s2"))
    moments = ["_s0", "_s1", "_s2"]
    sums = running_sums(terms, [F.asc("_blk"), F.asc("_r")], moments, ["_blk"]).select(
        "_r", "_blk", *[F.col(f"{c}_cum").alias(c) for c in moments]
    )
    totals = terms.groupBy("_blk").agg(*[F.sum(c).alias(f"_t{p}") for p, c in enumerate(moments)])
    hi = sums.select(
        (F.col("_r") - h).alias("_r"), F.col("_blk").alias("_bhi"), *[F.col(c).alias(f"_hi{p}") for p, c in enumerate(moments)]
    )
    lo = sums.join(F.broadcast(totals), "_blk").select(
        (F.col("_r") + h + 1).alias("_r"),
        F.col("_blk").alias("_blo"),
        *[F.col(c).alias(f"_lo{p}") for p, c in enumerate(moments)],
        *[F.col(f"_t{p}") for p in range(3)],
    )
    joined = ranked.join(hi, "_r", "left").join(lo, "_r", "left")
    # offset of each block start from the window centre, in units of h
    d_hi = (F.col("_bhi") * F.lit(size) + F.lit(1) - r) / F.lit(float(h))
    d_lo = F.coalesce((F.col("_blo") * F.lit(size) + F.lit(1) - r) / F.lit(float(h)), F.lit(0.0))
    zero = F.lit(0.0)
    crosses = F.col("_blo").isNotNull() & (F.col("_bhi") > F.col("_blo"))
    piece_hi = _shift([F.col(f"_hi{p}") for p in range(3)], -d_hi)
    piece_lo = _shift([F.coalesce(F.col(f"_lo{p}"), zero) for p in range(3)], -d_lo)
    piece_t = _shift([F.when(crosses, F.col(f"_t{p}")).otherwise(zero) for p in range(3)], -d_lo)
    m = [piece_hi[p] - piece_lo[p] + piece_t[p] for p in range(3)]
    d = (2 * h - 1) * (2 * h + 1) * (2 * h + 3)
    a = 3.0 * (3 * h * h + 3 * h - 1) / d
    b = 15.0 * h * h / d
    interior = F.lit(mean) + F.lit(a) * m[0] - F.lit(b) * m[2]
    head, tail = _edge_fit(ranked, value_col, n, window, polyorder)
    x_head = F.lit(2.0) * (r - F.lit(1)) / F.lit(window - 1) - F.lit(1.0)
    x_tail = F.lit(2.0) * (r - F.lit(n - window + 1)) / F.lit(window - 1) - F.lit(1.0)
    smooth = F.when(r <= h, _poly(head, x_head)).when(r > n - h, _poly(tail, x_tail)).otherwise(interior)
    return (
        joined.withColumn(out_col, smooth)
        .withColumn(rank_col, r)
        .drop("_r", "_bhi", "_blo", *[f"_{s}{p}" for s in ("hi", "lo", "t") for p in range(3)])
    )
