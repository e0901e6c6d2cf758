"""Tag statistics over trending videos: frequencies, top tags, popular-tag ratios."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import parse, text
from viewcast.operators import cleaning
from viewcast.operators.joins import join_group_stats
from viewcast.operators.ranking import global_rank, top_k
from viewcast.plans.channels import trending_distinct
from viewcast.session import cut_lineage
from viewcast.sources import tables

# Popular tag sets up to this size are broadcast; larger ones join by shuffle.
POPULAR_BROADCAST_LIMIT = 2_000_000

def tag_order() -> list[F.Column]:
    """Most occurrences first, ties by tag in binary order."""
    return [F.desc("occurrences"), F.asc("tag")]


def top_share_count(distinct: int, fraction: float) -> int:
    """max(1, floor(distinct x fraction)) in exact rational arithmetic."""
    return max(1, int(Fraction(distinct) * Fraction(str(fraction))))


def tag_counts(rows: DataFrame, tags: F.Column) -> DataFrame:
    """(tag, occurrences) over an array column; partial aggregation absorbs hot tags."""
    return rows.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct videos of every trimmed '|'-tag of trending rows."""
    rows = trending_distinct(spark, root, ["video_id", "tags"])
    exploded = rows.select("video_id", F.explode(text.trimmed_tags("tags", r"\|")).alias("tag"))
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("video_id").alias("videos")
    )


def _trimmed_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = trending_distinct(spark, root, ["tags"])
    return tag_counts(rows, text.trimmed_tags("tags", r"\|"))


def top_percent_tags(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """The top ``fraction`` of distinct tags (at least one) with rank and the distinct total.

    ``k`` grows with the data, so ranks come from a range-partitioned global
    rank rather than a single-task sort.
    """
    freq = _trimmed_tag_counts(spark, root)
    ranked = global_rank(freq, tag_order())
    u = ranked.count()
    k = top_share_count(u, fraction)
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "tag", "occurrences", F.lit(u).cast("long").alias("distinct_tags")
    )


def top_tags_20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most used tags with their share of all tag occurrences."""
    freq = _trimmed_tag_counts(spark, root)
    total = freq.agg(F.sum("occurrences")).scalar()
    return top_k(freq, k, tag_order()).select(
        "rank", "tag", "occurrences", (F.col("occurrences") / total).alias("share")
    )


def popular_tags(pieces: DataFrame, fraction: float) -> tuple[DataFrame, int]:
    """The most frequent ``max(1, floor(U x fraction))`` tags of an exploded ``tag`` column."""
    freq = pieces.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = global_rank(freq, tag_order())
    u = ranked.count()
    k = top_share_count(u, fraction)
    return ranked.where(F.col("rank") <= k).select("tag", F.col("occurrences").alias("_n")), k


def popular_ratio_rows(
    rows: DataFrame, fraction: float = 0.001, broadcast_tags: int = POPULAR_BROADCAST_LIMIT
) -> DataFrame:
    """Per row of ``rows`` (``_row_key``, ``tags``): raw '|'-piece count, pieces in the
    popular set, and their ratio.

    The popular set is broadcast if it has at most ``broadcast_tags`` tags; a larger one is
    joined by shuffle, with the rows of frequent tags spread over several tasks.
    """
    arr = cut_lineage(rows.select("*", text.raw_tags("tags").alias("_tags")))
    pieces = arr.select(F.explode("_tags").alias("tag"))
    popular, k = popular_tags(pieces, fraction)
    popular = popular.withColumn("_pop", F.lit(1))
    keys = [c for c in rows.columns if c != "tags"]
    exploded = arr.select(*keys, F.size("_tags").alias("tags_count"), F.explode_outer("_tags").alias("tag"))
    if k <= broadcast_tags:
        flagged = exploded.join(F.broadcast(popular), "tag", "left")
    else:
        flagged = join_group_stats(exploded, popular, "tag", F.xxhash64("_row_key"))
    per_row = flagged.groupBy(*keys, "tags_count").agg(F.sum(F.coalesce("_pop", F.lit(0))).alias("popular_tags"))
    return per_row.select(
        *keys,
        F.col("tags_count").cast("int").alias("tags_count"),
        F.col("popular_tags").cast("int").alias("popular_tags"),
        F.when(F.col("tags_count") > 0, F.col("popular_tags") / F.col("tags_count"))
        .otherwise(F.lit(0.0))
        .alias("popular_tag_ratio"),
    )


def popular_tag_ratio(spark: SparkSession, root: str, fraction: float = 0.001) -> DataFrame:
    """Per trending row, the share of its raw '|'-pieces in the most popular 0.1 % of tags."""
    rows = trending_distinct(spark, root, ["video_id", "tags"]).drop("is_trending")
    out = popular_ratio_rows(rows, fraction)
    return out.select("video_id", "tags_count", "popular_tags", "popular_tag_ratio")


def approx_distinct_tags_by_category(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Rows and approximate distinct tags per category and overall (HLL sketches).

    Per-category sketches are built with partial aggregation and the overall
    estimate is the union of those sketches, so no row is expanded twice.
    """
    raw = tables.videos(spark, root)
    rows = cleaning.distinct_rows(raw, ["categoryId", "tags"]).where(F.col("categoryId").isNotNull())
    exploded = rows.select("categoryId", F.posexplode_outer(text.trimmed_tags("tags", r"\|")).alias("pos", "tag"))
    per = exploded.groupBy(F.col("categoryId").alias("category_id")).agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("rows"),
        F.hll_sketch_agg("tag", lg_k).alias("sk"),
    )
    overall = per.agg(
        F.lit(None).cast("int").alias("category_id"),
        F.sum("rows").alias("rows"),
        F.hll_union_agg("sk").alias("sk"),
    )
    both = per.unionByName(overall)
    return both.select(
        "category_id", F.col("rows").cast("long").alias("rows"), F.hll_sketch_estimate("sk").alias("distinct_tags")
    )


def tag_pairs(tagged: DataFrame, min_videos: int = 5) -> DataFrame:
    """Unordered pairs of tags that at least ``min_videos`` videos carry together.

    ``tagged`` has one row for each distinct ``video_id`` and ``tag``.  Returns ``tag_a`` and ``tag_b`` (smaller
    text first), how many videos carry each and both, and ``lift``: how many times more often they occur
    together than if they were independent.

    A tag with too few videos cannot be in such a pair and is dropped before pairs are made, which leaves
    short lists.  Very common tags are spread over several tasks when their counts are joined, and
    pairs are counted before they are shuffled.
    """
    tagged = cut_lineage(tagged.select("video_id", "tag").distinct())
    total = tagged.select("video_id").distinct().count()
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_videos)
    rated = join_group_stats(tagged, cut_lineage(counts), "tag", F.xxhash64("video_id")).where("_n IS NOT NULL")
    lists = rated.groupBy("video_id").agg(F.sort_array(F.collect_list(F.struct("tag", "_n"))).alias("own"))
    # First each tag with those after it, then the pairs: no row holds all pairs of a video.
    first = lists.select("own", F.posexplode("own").alias("at", "a")).select(
        "a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("b")
    )
    pairs = first.groupBy(
        F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"), F.col("a._n").alias("videos_a"), F.col("b._n").alias("videos_b")
    ).agg(F.count(F.lit(1)).alias("videos_both"))
    # As doubles from the start: products of counts can exceed a long.
    lift = F.col("videos_both") * F.lit(float(total)) / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return pairs.where(F.col("videos_both") >= min_videos).withColumn("lift", lift)


def video_tags(spark: SparkSession, root: str) -> DataFrame:
    """``video_id`` and ``tag`` of trending videos, as often as their rows have them."""
    rows = tables.videos(spark, root).where((parse.flag("is_trending") == 1) & F.col("video_id").isNotNull())
    return rows.select("video_id", F.explode(text.trimmed_tags("tags", r"\|")).alias("tag"))


def tag_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """Tags that trending videos use together more often than chance."""
    return tag_pairs(video_tags(spark, root))


def best_partners(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` partners of each tag with the largest lifts above 1, by ``place``; ``pairs`` as in ``tag_pairs``."""
    strong = cut_lineage(pairs.where("lift > 1").withColumn("minus", -F.round("lift", 9)))
    one_way = lambda a, b: strong.select(F.col(a).alias("own"), F.col(b).alias("tag"), "minus", "lift", "videos_both")
    place = F.row_number().over(Window.partitionBy("own").orderBy("minus", "tag"))
    both_ways = one_way("tag_a", "tag_b").unionByName(one_way("tag_b", "tag_a"))
    return both_ways.withColumn("place", place).where(F.col("place") <= most)


def suggest_tags(requests: DataFrame, pairs: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` further tags for each request, by the lift of their pair with a tag it has.

    ``requests`` has ``request_id`` and ``tags``; ``pairs`` are those of ``tag_pairs``.  Only tags with a lift
    above 1 are suggested; ``because_of`` is the own tag of the strongest pair.  Lifts are compared
    rounded to 9 decimals, ties go to the smaller text.
    """
    own = requests.select("request_id", F.explode(text.trimmed_tags("tags", r"\|")).alias("own"))
    own = own.groupBy("request_id").agg(F.collect_set("own").alias("all"))
    own = cut_lineage(own.select("request_id", "all", F.explode("all").alias("own")))
    longest = own.agg(F.max(F.size("all"))).first()[0] or 0
    # Of the partners before a suggested tag, fewer than ``most`` are new to the request and the others are its own.
    partners = cut_lineage(best_partners(pairs, most + longest))
    near = F.struct("minus", F.col("own").alias("because_of"), "lift", "videos_both")
    new = own.join(partners, "own").where((F.col("place") <= most + F.size("all")) & ~F.array_contains("all", F.col("tag")))
    found = new.groupBy("request_id", "tag").agg(F.min(near).alias("best"))
    order = Window.partitionBy("request_id").orderBy("best.minus", "tag")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "request_id", "rank", "tag", "best.because_of", "best.lift", "best.videos_both"
    )


def request_tag_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Tags that trending videos use together with those of each form request."""
    return suggest_tags(tables.score_requests(spark, root), tag_pair_lift(spark, root))
