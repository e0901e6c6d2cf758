"""Distributed operators against brute-force versions on rows built by the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from viewcast.functions import special
from viewcast.operators import linear, metrics, tests_stat
from viewcast.operators.joins import join_group_stats
from viewcast.operators.ranking import global_rank, running_sums
from viewcast.operators.sampling import kfold, sample_per_group, stratified_parts, unit_hash
from viewcast.operators.smoothing import savgol_smooth


def test_special_functions_known_values():
    assert math.isclose(special.t_two_sided_p(2.0, 10), 0.0733880347707, rel_tol=1e-9)
    assert math.isclose(special.t_ppf(0.975, 10), 2.228138851986, rel_tol=1e-9)
    assert math.isclose(special.chi2_sf(3.84, 1), 0.0500435212, rel_tol=1e-8)
    assert math.isclose(special.chi2_sf(20.0, 10), 0.0292526881, rel_tol=1e-8)
    assert math.isclose(special.kolmogorov_sf(1.36), 0.0494858767, rel_tol=1e-6)
    x = np.linspace(3.0, 400.0, 2_000_001)
    d1, d2 = 5, 20
    b = math.exp(math.lgamma(d1 / 2) + math.lgamma(d2 / 2) - math.lgamma((d1 + d2) / 2))
    pdf = (d1 / d2) ** (d1 / 2) * x ** (d1 / 2 - 1) * (1 + d1 * x / d2) ** (-(d1 + d2) / 2) / b
    assert math.isclose(special.f_sf(3.0, d1, d2), np.trapezoid(pdf, x), rel_tol=1e-6)


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20), f"k{rng.randint(0, 5)}") for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int, s string")
    ranked = global_rank(df, [F.desc("v"), F.asc("s"), F.asc("id")], partitions=7)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[2], r[0])))}
    assert got == want


def test_running_sums_by_group(spark):
    rng = random.Random(5)
    rows = [(g, float(i), rng.randint(0, 9)) for g in ["a", "b", "c"] for i in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "g string, x double, w int")
    out = running_sums(df, [F.col("g"), F.col("x")], ["w"], ["g"], partitions=5).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "x", "w"]).sort_values(["g", "x"])
    pdf["want"] = pdf.groupby("g")["w"].cumsum()
    merged = out.merge(pdf, on=["g", "x", "w"])
    assert len(merged) == len(rows)
    assert (merged["w_cum"] == merged["want"]).all()


def test_skew_safe_join_equals_plain_join(spark):
    rng = random.Random(7)
    keys = ["hot"] * 400 + [f"k{rng.randint(0, 50)}" for _ in range(600)] + [None] * 20
    rows = [(i, k, rng.randint(1, 100)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, key string, v int")
    stats = df.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.sum("v").alias("s"))
    got = sorted(join_group_stats(df, stats, "key", F.xxhash64("id"), salt_buckets=8).select("id", "_n", "s").collect())
    want = sorted(df.join(stats, "key", "left").select("id", "_n", "s").collect())
    assert got == want


def test_sample_per_group_is_exact_and_seeded(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, cls int")
    a = sample_per_group(df, "cls", 200, 42, ["id"])
    b = sample_per_group(df, "cls", 200, 42, ["id"])
    ids_a = sorted(r["id"] for r in a.collect())
    assert ids_a == sorted(r["id"] for r in b.collect())
    assert len(set(ids_a)) == 400
    h = df.select("id", "cls", unit_hash(42, "id").alias("h")).toPandas()
    want = sorted(h.sort_values(["h", "id"]).groupby("cls").head(200)["id"].tolist())
    assert ids_a == want
    small = sample_per_group(df.where("cls = 0 AND id < 30"), "cls", 200, 42, ["id"])
    assert small.count() == 10


def test_split_and_folds(spark):
    rows = [(i, 1 if i < 1203 else 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, cls int")
    parts = stratified_parts(df, "cls", 0.2, 42, ["id"]).groupBy("cls", "part").count().collect()
    got = {(r["cls"], r["part"]): r["count"] for r in parts}
    assert got[(1, "test")] == math.floor(0.2 * 1203 + 0.5)
    assert got[(0, "test")] == math.floor(0.2 * 797 + 0.5)
    folds = kfold(df, "cls", 5, 1, ["id"]).groupBy("cls", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in sorted(folds, key=lambda r: r["fold"]) if r["cls"] == c]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def _scores(seed=11, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        label = rng.randint(0, 1)
        score = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.2))), 2)
        out.append((i, label, score))
    out += [(n + 1, 1, 0.0), (n + 2, 0, 1.0), (n + 3, 1, 0.57), (n + 4, 0, 0.57)]
    return out


def test_threshold_sweep_equals_brute_force(spark):
    rows = _scores()
    df = spark.createDataFrame(rows, "id int, label int, score double")
    got = {r["threshold"]: r for r in metrics.threshold_sweep(spark, df).collect()}
    for i in range(101):
        t = i * 0.01
        tp = sum(1 for _, y, s in rows if y == 1 and s >= t)
        fp = sum(1 for _, y, s in rows if y == 0 and s >= t)
        fn = sum(1 for _, y, s in rows if y == 1 and s < t)
        tn = sum(1 for _, y, s in rows if y == 0 and s < t)
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        assert math.isclose(got[t]["precision"], p) and math.isclose(got[t]["recall"], r)
        assert math.isclose(got[t]["accuracy"], (tp + tn) / len(rows))
    assert sum(1 for r in got.values() if r["is_best"]) == 1


def test_auc_equals_pairwise_count(spark):
    rows = _scores(13, 300)
    df = spark.createDataFrame(rows, "id int, label int, score double").withColumn("g", F.lit("m"))
    got = metrics.auc_by_group(df, ["g"]).first()["auc"]
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(got, want, rel_tol=1e-12)
    one_class = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.9)], "id int, label int, score double").withColumn("g", F.lit("m"))
    assert metrics.auc_by_group(one_class, ["g"]).first()["auc"] is None


def _design(n=300, seed=2):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 2, size=n).astype(float)
    x3 = rng.normal(size=n) * 3
    y = 1.0 + 0.5 * x1 - 0.3 * x2 + 0.2 * x3 + rng.normal(size=n) * (1 + np.abs(x1))
    return np.column_stack([np.ones(n), x1, x2, x3]), y


def test_ols_hc3_and_breusch_pagan_match_numpy(spark):
    x, y = _design()
    pdf = pd.DataFrame({"x0": x[:, 0], "x1": x[:, 1], "x2": x[:, 2], "x3": x[:, 3], "y": y})
    df = spark.createDataFrame(pdf).repartition(5)
    fit = linear.fit_ols(df, ["x0", "x1", "x2", "x3"], "y")
    n, k = x.shape
    xtx_inv = np.linalg.inv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    e = y - x @ beta
    mse = e @ e / (n - k)
    assert np.allclose(fit.beta, beta, rtol=1e-10)
    assert np.allclose(fit.plain_se, np.sqrt(np.diag(mse * xtx_inv)), rtol=1e-9)
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    meat = (x * ((e / (1 - h)) ** 2)[:, None]).T @ x
    assert np.allclose(fit.robust_se, np.sqrt(np.diag(xtx_inv @ meat @ xtx_inv)), rtol=1e-9)
    u = e * e
    b_aux = np.linalg.lstsq(x, u, rcond=None)[0]
    r2_aux = 1 - ((u - x @ b_aux) ** 2).sum() / ((u - u.mean()) ** 2).sum()
    assert math.isclose(fit.bp_lm, n * r2_aux, rel_tol=1e-8)
    tss = ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit.r2, 1 - (e @ e) / tss, rel_tol=1e-10)


def test_vif_matches_auxiliary_regressions(spark):
    x, _ = _design(200, 4)
    x = np.column_stack([x, x[:, 1] * 0.5 + x[:, 3] * 0.1 + np.random.default_rng(1).normal(size=200) * 0.05])
    g = x.T @ x
    got = linear.vif_from_gram(g, list(range(x.shape[1])))[1:]
    for j in range(1, x.shape[1]):
        others = [i for i in range(x.shape[1]) if i != j]
        b = np.linalg.lstsq(x[:, others], x[:, j], rcond=None)[0]
        r = x[:, j] - x[:, others] @ b
        r2 = 1 - (r @ r) / ((x[:, j] - x[:, j].mean()) ** 2).sum()
        assert math.isclose(got[j - 1], 1 / (1 - r2), rel_tol=1e-8)
    dependent = np.column_stack([x[:, :3], x[:, 1] + x[:, 2]])
    assert math.isinf(linear.vif_from_gram(dependent.T @ dependent, [0, 1, 2, 3])[3])


def test_chi_square_with_yates_and_welch():
    chi2, dof, p = tests_stat.chi2_independence([[10, 20], [30, 5]])
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    d = np.abs(obs - exp) - 0.5
    assert dof == 1 and math.isclose(chi2, (d * d / exp).sum(), rel_tol=1e-12)
    assert math.isclose(p, special.chi2_sf(chi2, 1))
    assert tests_stat.chi2_independence([[1, 2, 3]]) is None
    t, df, p = tests_stat.welch_t(5.0, 4.0, 30, 4.0, 9.0, 40)
    se = math.sqrt(4 / 30 + 9 / 40)
    assert math.isclose(t, 1.0 / se)
    assert tests_stat.welch_t(5.0, 4.0, 1, 4.0, 9.0, 40) == (None, None, None)


def test_shapiro_wilk_behaves():
    from viewcast.operators.normality import shapiro_wilk

    rng = np.random.default_rng(0)
    w_norm, p_norm = shapiro_wilk(rng.normal(size=2000))
    w_exp, p_exp = shapiro_wilk(rng.exponential(size=2000))
    assert 0.99 < w_norm <= 1.0 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-6
    w8, p8 = shapiro_wilk(np.array([2.1, 3.4, 1.9, 5.6, 4.4, 3.3, 2.8, 3.9]))
    assert 0.8 < w8 <= 1.0 and 0.0 <= p8 <= 1.0
    assert shapiro_wilk(np.array([1.0, 1.0, 1.0])) == (None, None)


def test_exact_quantiles_match_percentile(spark):
    from viewcast.operators.ranking import exact_quantiles

    rng = random.Random(9)
    rows = [("a" if i % 5 else "b", float(rng.randint(0, 50)) + rng.random() * (i % 3 == 0)) for i in range(700)]
    rows += [("c", 4.0), ("b", None), (None, 1.5), (None, 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, "v", ["g"], probs, partitions=6).collect()}
    want = {
        r["g"]: (r["n"], r["q"])
        for r in df.where("v IS NOT NULL").groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", probs).alias("q")).collect()
    }
    assert set(got) == set(want)
    for g in want:
        assert got[g][0] == want[g][0]
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[g][1], want[g][1]))


def test_assert_complete(spark):
    import pytest

    from viewcast.operators.cleaning import assert_complete

    df = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    assert_complete(df, ["a"])
    with pytest.raises(ValueError):
        assert_complete(df, ["a", "b"])


def savgol_brute(y: np.ndarray, window: int, polyorder: int) -> np.ndarray:
    """Savitzky-Golay by one least-squares fit per window; edges fitted to the first/last window."""
    n, h = len(y), window // 2
    out = np.empty(n)
    j = np.arange(-h, h + 1, dtype=float)
    for i in range(h, n - h):
        out[i] = np.polyval(np.polyfit(j, y[i - h : i + h + 1], polyorder), 0.0)
    pos = np.arange(window, dtype=float)
    head = np.polyfit(pos, y[:window], polyorder)
    tail = np.polyfit(pos, y[n - window :], polyorder)
    out[:h] = np.polyval(head, pos[:h])
    out[n - h :] = np.polyval(tail, pos[window - h :])
    return out


def test_savgol_smooth_matches_per_window_fits(spark):
    rng = np.random.default_rng(7)
    n = 403
    x = np.round(rng.uniform(0, 10, n), 1)  # rounded so the order has ties, broken by id
    y = np.sin(x) + rng.normal(0, 0.3, n)
    y[5] = 40.0  # one far outlier
    pdf = pd.DataFrame({"id": np.arange(n), "x": x, "y": y})
    df = spark.createDataFrame(pdf).repartition(5)
    want_order = pdf.sort_values(["x", "id"]).reset_index(drop=True)
    for window, order in [(21, 3), (51, 2), (403, 3)]:
        got = (
            savgol_smooth(df, [F.asc("x"), F.asc("id")], "y", window, order, "rank", "s")
            .toPandas()
            .sort_values("rank")
        )
        assert got["rank"].tolist() == list(range(1, n + 1))
        assert got["id"].tolist() == want_order["id"].tolist()
        want = savgol_brute(want_order["y"].to_numpy(), window, order)
        assert np.allclose(got["s"].to_numpy(), want, atol=1e-9), (window, order)


def test_savgol_smooth_keeps_precision_with_a_wide_window(spark):
    n, window = 120_000, 6_001
    h = window // 2
    rng = np.random.default_rng(11)
    y = rng.normal(0, 1, n) + 1e3  # a large offset makes cancellation in the prefix sums visible
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(n), "y": y})).repartition(8)
    got = savgol_smooth(df, [F.asc("id")], "y", window, 3, "rank", "s").select("rank", "s").toPandas()
    got = got.sort_values("rank")["s"].to_numpy()
    j = np.arange(-h, h + 1, dtype=float)
    c = 3.0 * (3 * h * h + 3 * h - 1 - 5 * j * j) / ((2 * h - 1) * (2 * h + 1) * (2 * h + 3))
    want = np.convolve(y, c[::-1], mode="valid")
    assert np.allclose(got[h : n - h], want, rtol=0, atol=1e-10)


def test_savgol_smooth_rejects_bad_windows(spark):
    import pytest

    df = spark.range(10).withColumn("y", F.col("id").cast("double"))
    for window, order in [(20, 3), (3, 2), (21, 4)]:
        with pytest.raises(ValueError):
            savgol_smooth(df, [F.asc("id")], "y", window, order)
    with pytest.raises(ValueError):
        savgol_smooth(df, [F.asc("id")], "y", 11, 3)


def test_quantiles_of_a_value_that_most_rows_have(spark):
    from viewcast.operators.ranking import exact_quantiles

    rng = np.random.default_rng(4)
    rows = [("a", 7.0)] * 4000 + [("a", float(v)) for v in rng.normal(7, 3, 1000)] + [("b", 1.0), ("b", -0.5), (None, 2.0)]
    probs = [0.0, 0.05, 0.5, 0.9, 0.95, 1.0]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.q) for r in exact_quantiles(df, "v", ["g"], probs, partitions=6).collect()}
    for g in ("a", "b", None):
        own = [v for k, v in rows if k == g]
        assert got[g][0] == len(own) and np.allclose(got[g][1], np.quantile(own, probs))


def test_robust_errors_without_a_row_that_decides_a_term(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=80)
    only = np.zeros(80)
    only[3] = 1.0
    y = 1 + 2 * x + rng.normal(size=80) * (1 + np.abs(x))
    fit = lambda rows, cols: linear.fit_ols(spark.createDataFrame(rows.tolist(), "one double, x double, only double, y double"), cols, "y")
    table = np.column_stack([np.ones(80), x, only, y])
    whole, rest = fit(table, ["one", "x", "only"]), fit(np.delete(table, 3, axis=0), ["one", "x"])
    assert np.isnan(whole.robust_se[2]) and whole.p_values(whole.robust_se)[2] is None
    assert np.allclose(whole.robust_se[:2], rest.robust_se, rtol=1e-6)
    assert np.isclose(whole.wald_f(whole.hc3_cov), rest.wald_f(rest.hc3_cov), rtol=1e-6)


def test_truncated_svd_of_terms(spark):
    from viewcast.operators.text_svd import TermSvd, word_terms

    rng, words = random.Random(6), ["red", "fox", "Blue", "sea", "42"]
    titles = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 6))) for _ in range(60)] + [None, "red, FOX!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string").select("id", word_terms("title").alias("terms"))
    rows = {r.id: r.terms for r in df.collect()}
    assert rows[60] == [] and rows[61] == ["red", "fox", "red fox"]
    svd = TermSvd.fit(df, "terms", 100, 3)
    matrix = np.array([[rows[i].count(t) for t in svd.terms] for i in range(62)], dtype=float)
    matrix *= np.log(63 / (1 + (matrix > 0).sum(0)))
    u, s, _ = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(svd.singular_values, s[:3])
    got = np.array([r[1] for r in df.select("id", svd.project(df, "terms")).orderBy("id").collect()])
    assert np.allclose(got @ got.T, (u[:, :3] * s[:3]) @ (u[:, :3] * s[:3]).T)
