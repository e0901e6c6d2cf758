"""Title words that set trending videos apart from ordinary ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.functions import special, text
from viewcast.operators import cleaning
from viewcast.operators.tests_stat import adjust_p_values
from viewcast.session import cut_lineage, ship_package
from viewcast.sources import tables


def word_effects(titles: DataFrame, min_videos: int = 5, level: float = 0.05) -> DataFrame:
    """How the share of videos with a word differs between trending and ordinary videos, for each title word.

    Reads ``video_id``, ``title`` and ``flag``; a video is trending if any of its rows is, and has the words of
    all its titles.  Words that fewer than ``min_videos`` videos have are left out.  ``p_value`` comes from a
    chi-square test with Yates' correction, ``q_value`` controls false discoveries over all words returned.
    Without videos of one class, or for a word that all videos have, there is no test.
    """
    ship_package(titles.sparkSession)
    rows = titles.groupBy("video_id", text.title_words("title").alias("words")).agg(F.max("flag").alias("flag"))
    rows = cut_lineage(rows)
    videos = cut_lineage(rows.groupBy("video_id").agg(F.max("flag").alias("trending")))
    n1, n = videos.agg(F.coalesce(F.sum("trending"), F.lit(0)), F.count(F.lit(1))).first()
    n0 = n - n1
    pairs = rows.select("video_id", F.explode("words").alias("word")).distinct()
    counts = pairs.join(videos, "video_id").groupBy("word").agg(
        F.sum("trending").cast("long").alias("trending_videos"),
        F.sum(1 - F.col("trending")).cast("long").alias("ordinary_videos"),
    )
    a, both = F.col("trending_videos"), F.col("trending_videos") + F.col("ordinary_videos")
    share = lambda c, total: (F.col(c) / total if total else F.lit(None)).cast("double")
    # All four cells of the table are off their expected counts by the same number.
    off = F.abs(a - both * n1 / max(n, 1))
    off = off - F.least(off, F.lit(0.5))
    spread = both.cast("double") * (n - both) * (float(n1) * n0 / max(n, 1) ** 3)
    tested = counts.where(both >= min_videos).select(
        "word",
        "trending_videos",
        "ordinary_videos",
        share("trending_videos", n1).alias("trending_share"),
        share("ordinary_videos", n0).alias("ordinary_share"),
        F.when(spread > 0, off * off / spread).alias("chi2"),
    )
    tested = cut_lineage(tested.withColumn("p_value", special.chi2_p_column()("chi2")).drop("chi2"))
    return adjust_p_values(tested, "p_value", "word").select(
        *tested.columns, "q_value", (F.col("q_value") < level).alias("significant")
    )


def title_word_effects(spark: SparkSession, root: str) -> DataFrame:
    """Title words of 2022 that trending and ordinary videos use differently."""
    return word_effects(cleaning.classifier_eligible(tables.videos(spark, root)).select("video_id", "title", "flag"))
