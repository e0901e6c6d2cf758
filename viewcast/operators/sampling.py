"""Seeded, hash-based sampling and splitting.

A row's fate depends only on a hash of its content and the seed, so results are
reproducible across runs, partitionings and executor losses.  Sampling a
fixed number of rows per class never routes a whole class through one task:
a hash threshold first thins each class to a small multiple of the target,
then an exact per-class row_number picks the rows with the smallest hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcast.session import cut_lineage

_UNIT_BITS = 53


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """Uniform value in [0, 1) from a seeded 64-bit hash."""
    return seeded_hash(seed, *cols).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)) / float(1 << _UNIT_BITS)


def sample_per_group(
    df: DataFrame, group_col: str, n: int, seed: int, key_cols: list[str], margin_sigmas: float = 12.0
) -> DataFrame:
    """Exactly ``min(n, group rows)`` rows per group: those with the smallest seeded hash.

    The number of groups must be small (classes); their sizes come from one
    aggregation.  Each group is pre-filtered by a hash threshold chosen so that
    the expected survivors exceed ``n`` by ``margin_sigmas`` standard
    deviations; the survivor count is checked and the unfiltered path is used
    for any group that came up short, so the result is always exact.
    """
    h = unit_hash(seed, *key_cols)
    sizes = {r[0]: r[1] for r in df.groupBy(group_col).count().collect()}
    fractions = {}
    for g, size in sizes.items():
        want = n + margin_sigmas * math.sqrt(n) + 10
        fractions[g] = 1.0 if size <= want else min(1.0, want / size)
    thr = F.lit(1.0)
    for g, f in fractions.items():
        thr = F.when(F.col(group_col).eqNullSafe(F.lit(g)), F.lit(f)).otherwise(thr)
    ranked_w = Window.partitionBy(group_col).orderBy("_h", *key_cols)
    candidates = df.withColumn("_h", h).where(F.col("_h") < thr)
    picked = (
        candidates.withColumn("_rn", F.row_number().over(ranked_w)).where(F.col("_rn") <= n).drop("_rn")
    )
    picked = cut_lineage(picked)
    got = {r[0]: r[1] for r in picked.groupBy(group_col).count().collect()}
    short = [g for g, size in sizes.items() if got.get(g, 0) < min(n, size)]
    if short:
        redo = (
            df.withColumn("_h", h)
            .where(F.col(group_col).isin(short))
            .withColumn("_rn", F.row_number().over(ranked_w))
            .where(F.col("_rn") <= n)
            .drop("_rn")
        )
        picked = picked.where(~F.col(group_col).isin(short)).unionByName(redo)
    return picked.drop("_h")


def stratified_parts(df: DataFrame, class_col: str, test_share: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Add ``part`` ('train'/'test'): per class the first round-half-up(share x rows)
    rows in seeded-hash order go to test.

    Meant for the bounded model tables (a few thousand rows per class).
    """
    w = Window.partitionBy(class_col).orderBy("_h", *key_cols)
    cnt = Window.partitionBy(class_col)
    return (
        df.withColumn("_h", seeded_hash(seed, *key_cols))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cn", F.count(F.lit(1)).over(cnt))
        .withColumn(
            "part",
            F.when(F.col("_rn") <= F.floor(F.col("_cn") * F.lit(test_share) + F.lit(0.5)), "test").otherwise("train"),
        )
        .drop("_h", "_rn", "_cn")
    )


def kfold(df: DataFrame, class_col: str, k: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Add ``fold`` 0..k-1: each class, in seeded-hash order, is cut into k stretches whose
    sizes differ by at most one, larger ones first.  Copies of a row are neighbours in
    that order, so they share a fold unless a cut falls between them."""
    w = Window.partitionBy(class_col).orderBy("_h", *key_cols)
    return (
        df.withColumn("_h", seeded_hash(seed, *key_cols))
        .withColumn("fold", (F.ntile(k).over(w) - 1).cast("int"))
        .drop("_h")
    )
