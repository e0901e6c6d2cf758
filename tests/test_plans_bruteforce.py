"""Jobs without reference SQL against brute-force pandas / numpy versions on small tables."""

from __future__ import annotations

import math
import re
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data_dir
from viewcast.plans import regression, scoring, tags, videos

FORMATS = ["%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y/%m/%d"]
STRICT = [
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z",
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{4}/\d{2}/\d{2}",
]
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
KEYWORDS = ["tutorial", "review", "vlog", "recipe", "guide", "tips", "how to", "best", "top", "learn", "make", "easy"]


def py_time(s):
    if s is None:
        return None
    t = s.strip(" ")
    for pat, fmt in zip(STRICT, FORMATS):
        if re.fullmatch(pat, t):
            try:
                return datetime.strptime(t, fmt)
            except ValueError:
                pass
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?", t)
    if m:
        try:
            return datetime(*[int(g) for g in m.groups()[:5]], int(m.group(6) or 0))
        except ValueError:
            return None
    return None


def py_count(s):
    if s is None:
        return 0
    t = s.strip(" ")
    return int(float(t)) if DECIMAL.fullmatch(t) else 0


def py_flag(s):
    if s is None:
        return None
    t = s.strip(" ").lower()
    return 1 if t in ("1", "1.0", "true") else 0 if t in ("0", "0.0", "false") else None


def py_missing(s):
    return s is None or s.strip(" ") == "" or s.strip(" ").lower() == "nan"


@pytest.fixture(scope="module")
def raw_odd():
    return pd.read_parquet(f"{data_dir('odd')}/videos.parquet")


def regression_rows_pandas(raw):
    d = raw.drop_duplicates().copy()
    d["ts"] = d["publishedAt"].map(py_time)
    d["flag"] = d["is_trending"].map(py_flag)
    d["views"] = d["view_count"].map(py_count)
    d = d[(d["flag"] == 1) & d["ts"].map(lambda t: t is not None and t.year == 2022) & (d["views"] > 0)].copy()
    d["comments"] = d["comment_count"].map(py_count)
    d["rate"] = d["comments"] / d["views"]
    return d


def test_feature_build_matches_pandas(spark, raw_odd):
    d = regression_rows_pandas(raw_odd)
    g = d[d["channelTitle"].notna()].groupby("channelTitle")
    act = g.size()
    avg_views = g["views"].mean()
    avg_rate = g["rate"].mean()
    want = []
    for _, r in d.iterrows():
        title = r["title"] if r["title"] is not None else ""
        tl = len(title)
        tags_n = 0 if py_missing(r["tags"]) else len(r["tags"].split("|"))
        desc = r["description"]
        dl = 0 if desc is None or desc.lower() == "nan" else len(desc)
        low = (desc or "").lower()
        ch = r["channelTitle"]
        want.append((
            r["video_id"], math.log1p(r["views"]), tl,
            (sum(1 for c in title if c.isupper()) / tl) if tl else 0.0,
            None if ch is None else int(act[ch]),
            None if ch is None else math.log1p(avg_views[ch]),
            None if ch is None else float(avg_rate[ch]),
            tags_n, (tags_n / tl) if tl else 0.0, dl, sum(1 for w in KEYWORDS if w in low),
        ))
    got = regression.feature_table(spark, data_dir("odd")).select(
        "video_id", "log_views", "title_length", "title_upper_ratio", "channel_activity", "log_channel_avg_views",
        "channel_avg_comment_rate", "tags_count", "tag_density", "desc_length", "desc_keyword_count",
    ).collect()
    assert_same_rows([tuple(r) for r in got], want, rel=1e-9)


@pytest.fixture(scope="module")
def fitted(spark):
    root = data_dir("sf0.001")
    d, names, x_cols = regression.design_table(regression.feature_table(spark, root), ["video_id", "views"])
    pdf = d.toPandas()
    x = pdf[x_cols].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    xtx_inv = np.linalg.pinv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    e = y - x @ beta
    n, k = x.shape
    mse = e @ e / (n - k)
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    return {"root": root, "pdf": pdf, "x": x, "y": y, "beta": beta, "e": e, "n": n, "k": k, "mse": mse, "h": h,
            "xtx_inv": xtx_inv, "names": names}


def test_fit_summary_and_coefficients(spark, fitted):
    f = fitted
    s = regression.regression_fit_summary(spark, f["root"]).first()
    tss = ((f["y"] - f["y"].mean()) ** 2).sum()
    r2 = 1 - f["e"] @ f["e"] / tss
    assert s["n"] == f["n"] and s["k"] == f["k"]
    assert math.isclose(s["r2"], r2, rel_tol=1e-9)
    assert math.isclose(s["mse"], f["mse"], rel_tol=1e-9)
    assert math.isclose(s["f_stat"], (r2 / (f["k"] - 1)) / ((1 - r2) / (f["n"] - f["k"])), rel_tol=1e-8)
    se = regression.robust_vs_plain_se(spark, f["root"]).collect()
    by = {r["variable"]: r for r in se}
    plain = np.sqrt(np.diag(f["mse"] * f["xtx_inv"]))
    meat = (f["x"] * ((f["e"] / (1 - f["h"])) ** 2)[:, None]).T @ f["x"]
    robust = np.sqrt(np.diag(f["xtx_inv"] @ meat @ f["xtx_inv"]))
    for i, name in enumerate(f["names"]):
        assert math.isclose(by[name]["coefficient"], f["beta"][i], rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(by[name]["plain_se"], plain[i], rel_tol=1e-7)
        assert math.isclose(by[name]["robust_se"], robust[i], rel_tol=1e-7)


def _t_quantile(q, df):
    """Student t quantile by bisection on a trapezoid integral of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)

    def cdf(t):
        g = np.linspace(0.0, t, 200_001)
        dens = c * (1 + g * g / df) ** (-(df + 1) / 2)
        return 0.5 + float(np.sum((dens[1:] + dens[:-1]) * np.diff(g)) / 2)

    lo, hi = 0.0, 50.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if cdf(mid) < q else (lo, mid)
    return (lo + hi) / 2


def test_coefficient_drift_against_pandas(spark, fitted):
    f = fitted
    got = {r["variable"]: r for r in regression.regression_coefficient_drift(spark, f["root"]).collect()}
    stored = pd.read_parquet(f"{f['root']}/model_terms.parquet").drop_duplicates()
    fresh = {r["variable"]: r for r in regression.hurdle_regression_fit(spark, f["root"]).collect()}
    for i, name in enumerate(f["names"]):
        assert math.isclose(fresh[name]["coefficient"], f["beta"][i], rel_tol=1e-7, abs_tol=1e-9)
    crit = _t_quantile(0.975, f["n"] - f["k"])
    st = {r.variable: r for r in stored.itertuples()}
    assert set(got) == set(st) | set(fresh)
    for name, g in got.items():
        s, fr = st.get(name), fresh.get(name)
        if s is None or fr is None:
            assert g["drifted"] and g["difference"] is None
            continue
        diff = fr["coefficient"] - s.coefficient
        assert math.isclose(g["difference"], diff, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g["z_difference"], diff / math.hypot(fr["std_err"], s.std_err), rel_tol=1e-9, abs_tol=1e-12)
        lo_s, hi_s = s.coefficient - crit * s.std_err, s.coefficient + crit * s.std_err
        lo_f, hi_f = fr["coefficient"] - crit * fr["std_err"], fr["coefficient"] + crit * fr["std_err"]
        assert math.isclose(g["stored_ci_low"], lo_s, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(g["fresh_ci_high"], hi_f, rel_tol=1e-6, abs_tol=1e-9)
        overlap = lo_f <= hi_s and lo_s <= hi_f
        assert g["intervals_overlap"] == overlap
        flipped = bool(fr["is_significant"]) != bool(s.is_significant)
        assert g["significance_changed"] == flipped
        assert g["drifted"] == ((not overlap) or flipped)


def test_residual_jobs(spark, fitted):
    f = fitted
    e, n, k, mse, h = f["e"], f["n"], f["k"], f["mse"], f["h"]
    res = regression.regression_residuals(spark, f["root"]).toPandas()
    assert len(res) == n
    assert np.allclose(np.sort(res["residual"]), np.sort(e), atol=1e-8)
    assert math.isclose(res["leverage"].sum(), k, rel_tol=1e-8)
    cooks = e * e * h / (k * mse * (1 - h) ** 2)
    assert np.allclose(np.sort(res["cooks_distance"]), np.sort(cooks), rtol=1e-6, atol=1e-12)
    hist = regression.residual_histogram_with_normal(spark, f["root"]).orderBy("bin").toPandas()
    counts, _ = np.histogram(e, bins=50, range=(e.min(), e.max()))
    assert hist["rows"].tolist() == counts.tolist()
    ks = regression.residual_normality_ks(spark, f["root"]).first()
    mu, sd = e.mean(), e.std(ddof=1)
    cdf = np.array([NormalDist(mu, sd).cdf(v) for v in np.sort(e)])
    i = np.arange(1, n + 1)
    d = max((i / n - cdf).max(), (cdf - (i - 1) / n).max())
    assert math.isclose(ks["d"], d, rel_tol=1e-6)
    qq = regression.residual_qq_points(spark, f["root"]).orderBy("i").toPandas()
    std = np.sort(e / math.sqrt(mse))
    assert np.allclose(qq["sample"], std, atol=1e-9)
    a = 0.375 if n <= 10 else 0.5
    theo = np.array([NormalDist().inv_cdf((j - a) / (n + 1 - 2 * a)) for j in range(1, n + 1)])
    assert np.allclose(qq["theoretical"], theo, atol=1e-9)
    assert math.isclose(qq["slope"][0], np.polyfit(theo, std, 1)[0], rel_tol=1e-8)


def test_trend_buckets_and_intervals(spark, fitted):
    f = fitted
    pdf = f["pdf"].copy()
    pdf["fitted"] = f["x"] @ f["beta"]
    pdf["residual"] = f["e"]
    pdf = pdf.sort_values(["fitted", "video_id", "residual"], na_position="first").reset_index(drop=True)
    n = len(pdf)
    pdf["bucket"] = [((r + 1) * 20 + n - 1) // n for r in range(n)]
    want = pdf.groupby("bucket").agg(rows=("residual", "size"), mf=("fitted", "mean"), mr=("residual", "mean"))
    got = regression.residual_trend_by_fitted_bucket(spark, f["root"]).toPandas().set_index("bucket").sort_index()
    assert got["rows"].tolist() == want["rows"].tolist()
    assert np.allclose(got["mean_residual"], want["mr"], atol=1e-9)
    from viewcast.functions.special import t_ppf

    tq = t_ppf(0.975, f["n"] - f["k"])
    half = tq * np.sqrt(f["mse"] + f["mse"] * f["h"])
    fit = f["x"] @ f["beta"]
    lower = np.maximum(0.0, np.expm1(fit - half))
    got_pi = regression.regression_prediction_intervals(spark, f["root"]).toPandas()
    assert np.allclose(np.sort(got_pi["lower"]), np.sort(lower), rtol=1e-7)


def test_residual_smooth_curve(spark, fitted):
    from tests.test_operators import savgol_brute

    f = fitted
    pdf = f["pdf"].copy()
    pdf["fitted"] = f["x"] @ f["beta"]
    pdf["residual"] = f["e"]
    pdf["near"] = pdf["fitted"].round(9)  # equal rows differ in the last digits
    pdf = pdf.sort_values(["near", "video_id", "residual"], na_position="first").reset_index(drop=True)
    n = len(pdf)
    w = max(50, n // 20)
    w += 1 - w % 2
    got = regression.residual_smooth_curve(spark, f["root"]).toPandas().sort_values("rank")
    assert len(got) == n and set(got["window"]) == {w}
    assert np.allclose(got["residual"].to_numpy(), pdf["residual"].to_numpy(), atol=1e-9)
    if n > w:
        want = savgol_brute(pdf["residual"].to_numpy(), w, 3)
        assert np.allclose(got["smooth_residual"].to_numpy(), want, atol=1e-8)
    else:
        assert got["smooth_residual"].isna().all()


def test_approximate_jobs_within_bounds(spark, raw_odd):
    root = data_dir("sf0.01")
    q = videos.approx_views_quantiles(spark, root).toPandas().set_index("channel_id")
    typed = videos._valid_typed(spark, root).select("channel_id", "view_count").toPandas()
    for ch, grp in typed.groupby("channel_id"):
        vals = np.sort(grp["view_count"].to_numpy())
        n = len(vals)
        for col, p in [("q50", 0.5), ("q90", 0.9), ("q99", 0.99)]:
            v = q.loc[ch, col]
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) > 0
            assert min(abs(r + 1 - p * n) for r in ranks) <= max(1.0, 0.01 * n) + 1
    approx = {r["category_id"]: r["distinct_tags"] for r in tags.approx_distinct_tags_by_category(spark, root).collect()}
    exact = spark.read.parquet(f"{root}/videos.parquet").distinct().where("categoryId IS NOT NULL")
    from pyspark.sql import functions as F

    from viewcast.functions import text

    ex = exact.select("categoryId", F.explode(text.trimmed_tags("tags", r"\|")).alias("t"))
    per = {r[0]: r[1] for r in ex.groupBy("categoryId").agg(F.count_distinct("t")).collect()}
    per[None] = ex.select("t").distinct().count()
    for cat, n in per.items():
        assert abs(approx[cat] - n) <= 0.05 * n + 1


def test_request_contributions_sum_to_prediction(spark):
    root = data_dir("sf0.001")
    pred = {r["request_id"]: r for r in scoring.request_view_scoring(spark, root).collect()}
    contrib = scoring.request_term_contributions(spark, root).toPandas()
    sums = contrib.groupby("request_id")["contribution"].sum()
    for rid, total in sums.items():
        assert math.isclose(total, pred[rid]["log_pred"], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(pred[rid]["positive_sum"] + pred[rid]["negative_sum"], total, rel_tol=1e-9, abs_tol=1e-9)


def test_strict_format_detection_brute_force(spark, raw_odd):
    got = {r["column_name"]: r for r in videos.strict_date_format_detection(spark, data_dir("odd")).collect()}
    for col in ["publishedAt", "trending_date"]:
        vals = raw_odd[col].tolist()
        def parses(v, i):
            if v is None:
                return False
            t = v.strip(" ")
            if i < 4:
                if not re.fullmatch(STRICT[i], t):
                    return False
                try:
                    datetime.strptime(t, FORMATS[i])
                    return True
                except ValueError:
                    return False
            return py_time(v) is not None and not any(parses(v, j) for j in range(4))
        counts = [sum(parses(v, i) for v in vals) for i in range(5)]
        chosen = next((i for i in range(5) if counts[i] > 0), None)
        anyp = [py_time(v) is not None for v in vals]
        assert got[col]["null_rows"] == sum(v is None for v in vals)
        assert got[col]["unparsed_rows"] == sum(v is not None and not a for v, a in zip(vals, anyp))
        if chosen is not None:
            assert got[col]["parsed_rows"] == counts[chosen]
            assert got[col]["lost_rows"] == sum(a and not parses(v, chosen) for v, a in zip(vals, anyp))
