"""Channel history against a look at every earlier video, on made-up and on odd rows."""

import datetime as dt
import random
from collections import defaultdict

from tests.conftest import assert_same_rows, data_dir
from viewcast.operators import cleaning
from viewcast.plans.history import channel_history, channel_history_at_publish
from viewcast.sources import tables

SCHEMA = "channel_id string, video_id string, published_at timestamp_ntz, trending_day date, view_count long"


def expected(rows):
    videos = defaultdict(list)
    for channel, video, published, day, views in rows:
        videos[channel, video].append((published, day, views))
    first = {k: min(r[0] for r in v) for k, v in videos.items()}
    out = []
    for (channel, video), at in first.items():
        earlier = [k for k, t in first.items() if k[0] == channel and t < at]
        highs = []
        for k in earlier:
            shown = [views for _, day, views in videos[k] if day and day < at.date()]
            highs += [max(shown)] if shown else []
        last = max((first[k] for k in earlier), default=None)
        out.append((channel, video, at, len(earlier), last, len(highs), sum(highs) / len(highs) if highs else None))
    return out


def test_matches_a_look_at_every_earlier_video(spark):
    rng, start = random.Random(1), dt.datetime(2022, 1, 1)
    rows = []
    for _ in range(900):  # channel "a" has most rows; a trending day can lie before the publication
        at = start + dt.timedelta(days=rng.randint(0, 20), hours=rng.choice([0, 0, 7, 23]))
        day = rng.choice([None, (at + dt.timedelta(days=rng.randint(-3, 9))).date()])
        rows.append((rng.choice("aaaaabcA"), f"v{rng.randint(0, 150)}", at, day, rng.choice([0, 5, 10, 1000, 10**12])))
    rows += rows[:50]
    got = channel_history(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert_same_rows([tuple(r) for r in got], expected(rows))


def test_odd_rows(spark):
    root = data_dir("odd")
    typed = cleaning.typed_snapshots(tables.videos(spark, root), SCHEMA.replace(",", "").split()[::2])
    got = channel_history_at_publish(spark, root).collect()
    assert_same_rows([tuple(r) for r in got], expected([tuple(r) for r in typed.collect()]))
    assert channel_history(spark.createDataFrame([], SCHEMA)).count() == 0
