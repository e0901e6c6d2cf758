"""Classifier-side jobs against pandas versions and model persistence round trips."""

from __future__ import annotations

import math
import re
import tempfile

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_plans_bruteforce import py_flag, py_missing, py_time
from viewcast.plans import classifier, regression, videos


def period(h):
    return "dawn" if h < 6 else "morning" if h < 12 else "afternoon" if h < 18 else "evening"


@pytest.fixture(scope="module")
def eligible_pandas():
    root = data_dir("odd")
    raw = pd.read_parquet(f"{root}/videos.parquet")
    cats = pd.read_parquet(f"{root}/video_categories.parquet").set_index("category_id")["category_name"].to_dict()
    raw["ts"] = raw["publishedAt"].map(py_time)
    raw["flag"] = raw["is_trending"].map(py_flag)
    keys = ["video_id", "title", "channelId", "channelTitle", "categoryId", "view_count", "likes", "comment_count"]
    e = raw[raw[keys].notna().all(axis=1) & raw["ts"].notna() & raw["flag"].notna()].copy()
    e = e[e["ts"].map(lambda t: t.year == 2022)]
    rows = []
    for _, r in e.iterrows():
        title = r["title"]
        tag_list = [] if py_missing(r["tags"]) else [t.strip(" ") for t in r["tags"].split(",") if t.strip(" ")]
        rows.append((
            r["video_id"], len(title), title.count("?") + title.count("!"), len(tag_list), r["ts"].hour,
            int(any(t.lower() in title.lower() for t in tag_list)), int(r["ts"].weekday() >= 5),
            period(r["ts"].hour), cats.get(int(r["categoryId"]), "Unknown"), int(r["flag"]),
        ))
    return pd.DataFrame(rows, columns=classifier.FEATURE_COLUMNS)


def test_eligible_features_match_pandas(spark, eligible_pandas):
    got = classifier.eligible_features(spark, data_dir("odd")).select(*classifier.FEATURE_COLUMNS).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in eligible_pandas.itertuples(index=False)])


def test_describe_summary_matches_pandas(spark, eligible_pandas):
    got = {r["feature"]: r for r in classifier.describe_summary(spark, data_dir("odd")).collect()}
    for c in classifier.NUMERIC_FEATURES + classifier.CATEGORICAL_FEATURES:
        s = eligible_pandas[c]
        txt = s.astype(str)
        vc = txt.value_counts()
        top = sorted(vc[vc == vc.max()].index)[0]
        r = got[c]
        assert (r["count"], r["unique"], r["top"], r["freq"]) == (len(s), s.nunique(), top, vc.max())
        if c in classifier.NUMERIC_FEATURES:
            assert math.isclose(r["mean"], s.mean(), rel_tol=1e-12)
            assert math.isclose(r["std"], s.std(ddof=1), rel_tol=1e-9)
            assert r["q25"] == np.percentile(s, 25) and r["q75"] == np.percentile(s, 75)


def _chi2(table):
    t = np.asarray(table, dtype=float)
    exp = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    dof = (t.shape[0] - 1) * (t.shape[1] - 1)
    diff = np.abs(t - exp)
    if dof == 1:
        diff = np.maximum(diff - 0.5, 0.0)
    return float((diff**2 / exp).sum())


def test_contingency_cells_and_chi_square_match_pandas(spark, eligible_pandas):
    root = data_dir("odd")
    got = classifier.feature_contingency_cells(spark, root).collect()
    tests = {r["variable"]: r for r in classifier.classifier_feature_tests(spark, root).collect() if r["test"] == "chi_square"}
    e = eligible_pandas
    for var in ["tags_in_title", "is_weekend", "time_period", "category"]:
        ct = pd.crosstab(e[var].astype(str), e["is_trending"]).reindex(columns=[0, 1], fill_value=0)
        mine = {r["level"]: r for r in got if r["variable"] == var}
        assert set(mine) == set(ct.index)
        for level, row in ct.iterrows():
            assert (mine[level]["ordinary"], mine[level]["trending"]) == (row[0], row[1])
            assert math.isclose(mine[level]["share_of_trending"], row[1] / ct[1].sum(), rel_tol=1e-12)
        order = sorted(ct.index, key=lambda lv: (-(ct.loc[lv, 0] + ct.loc[lv, 1]), lv))
        assert [mine[lv]["level_rank"] for lv in order] == list(range(1, len(order) + 1))
        text = "; ".join(f"{lv}: ordinary={ct.loc[lv, 0]}, trending={ct.loc[lv, 1]}" for lv in order[:5])
        assert all(r["table_text"] == text for r in mine.values())
        if ct.shape[0] > 1:
            assert math.isclose(tests[var]["statistic"], _chi2(ct.to_numpy()), rel_tol=1e-9, abs_tol=1e-12)


def test_balanced_sample_sizes(spark, eligible_pandas):
    out = classifier.classifier_dataset_build(spark, data_dir("odd"), out_dir=tempfile.mkdtemp(prefix="viewcast-ds-"))
    got = out.toPandas()
    for cls in (0, 1):
        assert (got["is_trending"] == cls).sum() == min(2500, (eligible_pandas["is_trending"] == cls).sum())
    merged = got.merge(eligible_pandas.drop_duplicates(), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def test_continuous_report_matches_pandas(spark):
    root = data_dir("sf0.001")
    frame = regression._continuous_frame(spark, root).toPandas()
    got = {(r["variable"], r["stage"]): r for r in regression.continuous_variable_report(spark, root).collect()}
    for name in regression.CONTINUOUS_NAMES:
        for stage, s in [("original", frame[name].dropna()), ("log", np.log1p(frame[name].dropna()))]:
            r = got[(name, stage)]
            assert r["n"] == len(s)
            assert math.isclose(r["median"], s.median(), rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(r["skew"], s.skew(), rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r["kurtosis"], s.kurt(), rel_tol=1e-6, abs_tol=1e-9)


def test_title_signal_rates_match_pandas(spark):
    root = data_dir("odd")
    typed = videos._valid_typed(spark, root).select("is_trending", "title", "tags").toPandas()
    got = {r["is_trending"]: r for r in videos.title_signal_rates(spark, root).collect()}
    for flag, g in typed.groupby("is_trending"):
        titles = g["title"].fillna("")
        lengths = titles.map(len)
        upper = [sum(ch.isupper() for ch in t) / len(t) if t else 0.0 for t in titles]
        punct = titles.map(lambda t: any(ch in t for ch in "?!？！"))
        def tag_in(t, tags):
            if tags is None:
                return False
            parts = [p.strip(" ").lower() for p in tags.replace("|", ",").split(",")]
            return any(p and p in t.lower() for p in parts)
        tin = [tag_in(t, tg) for t, tg in zip(titles, g["tags"])]
        r = got[flag]
        assert r["rows"] == len(g)
        assert math.isclose(r["mean_title_length"], lengths.mean(), rel_tol=1e-12)
        assert math.isclose(r["mean_upper_ratio"], float(np.mean(upper)), rel_tol=1e-9)
        assert math.isclose(r["punct_share"], punct.mean(), rel_tol=1e-12)
        assert math.isclose(r["tag_in_title_share"], float(np.mean(tin)), rel_tol=1e-12)


def test_top_feature_labels_follow_importance(spark):
    root = data_dir("sf0.001")
    imp = classifier.trend_feature_importance(spark, root).where("rank IS NOT NULL").toPandas()
    got = classifier.trend_top_feature_labels(spark, root).toPandas().sort_values("rank")
    want = imp.sort_values("rank").head(12)
    assert got["feature"].tolist() == want["feature"].tolist()
    for prefix_free, name in zip(got["label"], got["feature"]):
        expect = name
        for prefix in ["num_", "cat_", "category_", "time_period_"]:
            expect = expect[len(prefix):] if expect.startswith(prefix) else expect
        assert prefix_free == expect
    assert all((d == "raises") == (c > 0) for d, c in zip(got["direction"], got["coefficient"]))
