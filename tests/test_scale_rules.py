"""Properties that keep the jobs right and fast on large inputs and in any session."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from viewcast import session
from viewcast.functions.parse import parse_time
from viewcast.operators import cleaning, linear
from viewcast.operators.sampling import kfold
from viewcast.plans import classifier, predictions, regression, tags, videos
from viewcast.sources import tables
from viewcast.sources.encodings import read_csv_with_fallback, write_csv


def test_times_do_not_depend_on_the_session_time_zone(spark):
    texts = ["2022-03-13T02:30:00Z", "2022-11-06 01:30:00", "2022-03-27", "2021/12/31", "2022/1/2 3:04", " 2022-05-05 ", "2022-13-01", "x", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    want = ["2022-03-13 02:30:00", "2022-11-06 01:30:00", "2022-03-27 00:00:00", "2021-12-31 00:00:00", "2022-01-02 03:04:00", "2022-05-05 00:00:00"]
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in frame.orderBy("i").select(parse_time("t").cast("string")).collect()]
            assert got == want + [None] * 4, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job", [videos.channel_concentration, videos.title_signal_rates, videos.description_signal_rates])
def test_long_texts_are_not_shuffled(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [" in line and "_row_key" in line]
    assert keys and not any(re.search(r"\b(description|tags|title)#", k) for k in keys)


def test_copies_share_a_fold(spark):
    rows = [("a", f"v{i // 2}") for i in range(200)]
    folds = kfold(spark.createDataFrame(rows, "cls string, id string"), "cls", 5, 1, ["id"])
    split = folds.groupBy("id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count()
    assert split <= 4
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [40] * 5


def test_constant_column_has_infinite_vif():
    x = np.column_stack([np.ones(50), np.arange(50.0), np.full(50, 3.0), np.eye(50)[:, 7]])
    vif = linear.vif_from_gram(x.T @ x, [0, 1, 2, 3])
    assert vif[2] == float("inf") and vif[1] < 2 and vif[3] < 2


def test_smoother_window_fits_the_rows():
    assert [regression.smooth_window(n) for n in (3, 6, 50, 51, 52, 5000)] == [3, 5, 49, 51, 51, 251]


def test_large_popular_sets_give_the_same_ratios(spark):
    rows = spark.createDataFrame([(f"k{i}", "hot|" + "|".join(f"t{j}" for j in range(i % 7))) for i in range(60)], "_row_key string, tags string")
    small, large = (sorted(map(tuple, tags.popular_ratio_rows(rows, 0.5, limit).collect())) for limit in (100, 0))
    assert small == large and len(small) == 60


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: None)
    conf = SimpleNamespace(get=lambda *a: "/data/warehouse")
    on = lambda master: SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)
    assert session.work_dir(on("local[4]"), "x").startswith("/data/warehouse/")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.work_dir(on(master), "x")


def test_completing_labels_again_changes_nothing(spark):
    root = data_dir("odd")
    once = predictions.prediction_label_backfill(spark, root)
    again = predictions.complete_labels(once, tables.videos(spark, root))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_valid_utf8_with_a_replacement_character_stays_utf8(spark, tmp_path):
    # Made-up exports: one holds a real U+FFFD, one is Latin-1.
    (tmp_path / "a.csv").write_bytes("id,name\n1,caf\u00e9 \ufffd\n".encode())
    (tmp_path / "b.csv").write_bytes("id,name\n2,caf\u00e9\n".encode("latin1"))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    got = {(r.id, r.name, r.encoding) for r in read_csv_with_fallback(spark, str(tmp_path), schema).collect()}
    assert got == {("1", "caf\u00e9 \ufffd", "utf-8"), ("2", "caf\u00e9", "latin1")}


def test_csv_files_have_a_limited_number_of_rows(spark, tmp_path):
    rows = spark.range(0, 2500, 1, 1).selectExpr("id", "concat('line', char(10), id) AS name")
    write_csv(rows, f"{tmp_path}/out", file_rows=1000)
    back = read_csv_with_fallback(spark, f"{tmp_path}/out/*.csv", rows.schema)
    assert sorted(r["count"] for r in back.groupBy("source_file").count().collect()) == [500, 1000, 1000]
    assert back.select("id", "name").exceptAll(rows).isEmpty()


def test_publish_times_are_parsed_once_in_the_filter(spark):
    eligible = cleaning.classifier_eligible(tables.videos(spark, data_dir("sf0.001"))).groupBy("flag").count()
    plan = eligible._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd HH:mm:ss X") == 1


def test_title_text_model_uses_the_split_of_the_base_model(spark, monkeypatch):
    # Made-up videos: those with a cat in the title trend.
    rng = random.Random(4)
    rows = [
        (f"k{i}", f"{('dog', 'cat')[i % 2]} {rng.randrange(60)} {rng.randrange(60)}", i % 9, 0, 3, i % 24, 0, 0, "dawn", "c", i % 2, "test" if i % 5 == 0 else "train")
        for i in range(200)
    ]
    names = ["_row_key", "title", *classifier.NUMERIC_FEATURES, *classifier.CATEGORICAL_FEATURES, "is_trending", "part"]
    base = dict.fromkeys(["accuracy", "precision", "recall", "f1", "auc"], 0.5) | {"c": 1.0, "n_train": 160, "n_test": 40}
    monkeypatch.setattr(classifier, "train_model", lambda *a: base | {"split": spark.createDataFrame(rows, names)})
    monkeypatch.setattr(classifier, "split_table", lambda *a: pytest.fail("the feed is sampled again"))
    got = {r.model: r for r in classifier.title_text_trend_model(spark, "").collect()}
    assert got["with_title_text"].auc > 0.9 and got["base"].auc == 0.5
