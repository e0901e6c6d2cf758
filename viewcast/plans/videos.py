"""Jobs over the raw snapshot feed: parsing audits, data quality and overviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import parse, text
from viewcast.operators import cleaning
from viewcast.operators.sampling import sample_per_group
from viewcast.sources import tables

PERIODS = ["dawn", "morning", "afternoon", "evening"]


def _flagged_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a flag and a parsed publish time; repeats count."""
    raw = tables.videos(spark, root)
    typed = cleaning.with_typed(raw)
    return typed.where(F.col("flag").isNotNull() & F.col("published_at").isNotNull())


def publish_time_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise parse of publish and trending times; which layout matched."""
    raw = tables.videos(spark, root)
    return raw.select(
        "video_id",
        "publishedAt",
        parse.parse_time("publishedAt").alias("published_at"),
        parse.parse_time("trending_date").alias("trending_at"),
        parse.time_format_index("publishedAt").alias("format_index"),
    )


def strict_date_format_detection(spark: SparkSession, root: str) -> DataFrame:
    """Whole-column layout choice (first layout that parses any value) and its losses.

    One aggregation pass computes, for both columns and every layout, how many
    values it parses and how many values some other layout would have parsed.
    """
    raw = tables.videos(spark, root)
    fmts = parse.TIME_FORMATS
    aggs = []
    for c in ["publishedAt", "trending_date"]:
        parsed = [parse.parse_with(c, f).isNotNull() for f in fmts]
        any_parsed = parse.parse_time(c).isNotNull()
        for i, p in enumerate(parsed):
            aggs.append(F.count_if(p).alias(f"{c}_p{i}"))
            aggs.append(F.count_if(any_parsed & ~p).alias(f"{c}_l{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~any_parsed).alias(f"{c}_u"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_n"))
    one = raw.agg(*aggs)
    rows = []
    for c in ["publishedAt", "trending_date"]:
        chosen = F.coalesce(*[F.when(F.col(f"{c}_p{i}") > 0, F.lit(f)) for i, f in enumerate(fmts)])
        parsed_rows = F.coalesce(*[F.when(F.col(f"{c}_p{i}") > 0, F.col(f"{c}_p{i}")) for i in range(len(fmts))], F.lit(0))
        lost_rows = F.coalesce(*[F.when(F.col(f"{c}_p{i}") > 0, F.col(f"{c}_l{i}")) for i in range(len(fmts))], F.lit(0))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                chosen.alias("chosen_format"),
                parsed_rows.cast("long").alias("parsed_rows"),
                lost_rows.cast("long").alias("lost_rows"),
                F.col(f"{c}_u").cast("long").alias("unparsed_rows"),
                F.col(f"{c}_n").cast("long").alias("null_rows"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def publish_year_filter(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Rows published in ``year``; every row when no publish time parses at all."""
    raw = tables.videos(spark, root)
    ts = parse.parse_time("publishedAt")
    parsed_any = raw.agg(F.count(ts)).scalar()
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return raw.where(((ts >= lo) & (ts < hi)) | (parsed_any == 0)).select(
        "video_id", "publishedAt", "channelId", "view_count", "is_trending"
    )


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Null and blank/'nan' counts per raw column, in one pass."""
    raw = tables.videos(spark, root)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in tables.VIDEO_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if dict(raw.dtypes)[c] == "string":
            t = F.lower(F.trim(F.col(c)))
            aggs.append(F.count_if(F.col(c).isNotNull() & ((t == "") | (t == "nan"))).alias(f"{c}__blank"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
    one = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").cast("long").alias("null_count"),
            F.col(f"{c}__blank").cast("long").alias("blank_count"),
            F.try_divide(F.col(f"{c}__null") + F.col(f"{c}__blank"), F.col("_rows").cast("double")).alias("missing_share"),
        )
        for c in tables.VIDEO_COLUMNS
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


KEY_COLUMNS = [
    "video_id", "title", "publishedAt", "channelId", "channelTitle", "categoryId",
    "view_count", "likes", "comment_count", "is_trending",
]


def _key_missing(c: str):
    if c == "publishedAt":
        return parse.parse_time("publishedAt").isNull()
    if c == "is_trending":
        return parse.flag("is_trending").isNull()
    return F.col(c).isNull()


def key_column_drop_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing each key column, rows missing any, and rows kept."""
    raw = tables.videos(spark, root)
    any_missing = F.lit(False)
    for c in KEY_COLUMNS:
        any_missing = any_missing | _key_missing(c)
    one = raw.agg(
        *[F.count_if(_key_missing(c)).alias(c) for c in KEY_COLUMNS],
        F.count_if(any_missing).alias("_any"),
        F.count_if(~any_missing).alias("_kept"),
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing"), F.lit(None).cast("long").alias("kept"))
        for c in KEY_COLUMNS
    ]
    rows.append(F.struct(F.lit("any").alias("column_name"), F.col("_any").cast("long").alias("missing"), F.col("_kept").cast("long").alias("kept")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each text count column converts: parsed, zero-filled, exponent, padded, zero."""
    raw = tables.videos(spark, root)
    aggs = []
    for c in cleaning.COUNT_COLUMNS:
        ok = parse.is_decimal_text(c)
        aggs += [
            F.count_if(ok).alias(f"{c}__parsed"),
            F.count_if(~ok).alias(f"{c}__zero"),
            F.count_if(ok & F.col(c).rlike("[eE]")).alias(f"{c}__exp"),
            F.count_if(ok & (F.col(c) != F.trim(F.col(c)))).alias(f"{c}__pad"),
            F.count_if(ok & (F.trim(F.col(c)).try_cast("double") == 0)).alias(f"{c}__zv"),
        ]
    one = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__parsed").cast("long").alias("parsed"),
            F.col(f"{c}__zero").cast("long").alias("zero_filled"),
            F.col(f"{c}__exp").cast("long").alias("exponent_form"),
            F.col(f"{c}__pad").cast("long").alias("padded"),
            F.col(f"{c}__zv").cast("long").alias("zero_value"),
            (F.col(f"{c}__parsed") + F.col(f"{c}__zero")).cast("long").alias("total"),
        )
        for c in cleaning.COUNT_COLUMNS
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def truth_flag_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each raw truth spelling of is_trending and comments_disabled, its 1/0 and frequency."""
    raw = tables.videos(spark, root)
    stacked = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("is_trending").alias("column_name"), F.col("is_trending").alias("raw_value")),
                F.struct(F.lit("comments_disabled").alias("column_name"), F.col("comments_disabled").alias("raw_value")),
            )
        ).alias("r")
    ).select("r.*")
    return stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "raw_value", parse.flag("raw_value").alias("normalized"), "rows"
    )


def class_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class and per (class, time period), with shares of class and of all."""
    rows = _flagged_parsed(spark, root).select(
        F.col("flag").alias("is_trending"), parse.time_period(F.hour("published_at")).alias("time_period")
    )
    per = rows.groupBy("is_trending", "time_period").agg(F.count(F.lit(1)).alias("rows"))
    # ``per`` has at most 2 x 4 rows, so windows over it are trivially small.
    class_w = Window.partitionBy("is_trending")
    all_w = Window.partitionBy()
    per = per.withColumn("_class", F.sum("rows").over(class_w)).withColumn("_all", F.sum("rows").over(all_w))
    classes = per.groupBy("is_trending").agg(F.sum("rows").alias("rows"), F.first("_all").alias("_all")).select(
        "is_trending", F.lit("all").alias("time_period"), "rows", F.col("rows").alias("_class"), "_all"
    )
    out = per.unionByName(classes)
    return out.select(
        "is_trending",
        "time_period",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.col("_class")).alias("share_of_class"),
        (F.col("rows") / F.col("_all")).alias("share_of_all"),
    )


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the cleaned rows."""
    rows = _flagged_parsed(spark, root)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("flag").cast("double")).alias("trending_share"),
        F.min(F.to_date("published_at")).alias("first_date"),
        F.max(F.to_date("published_at")).alias("last_date"),
        F.min("view_count_n").alias("min_views"),
        F.max("view_count_n").alias("max_views"),
        F.avg(F.col("view_count_n").cast("double")).alias("mean_views"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channelId").alias("channels"),
    )


def raw_video_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows failing validation with the first failed rule."""
    return cleaning.quarantined(tables.videos(spark, root))


def engagement_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean views, like rate and log views by publish hour and by weekday, per class.

    One pass aggregates sums per (class, hour, weekday), at most 2 x 24 x 7
    groups; both dimensions are rolled up from that small table.
    """
    rows = _flagged_parsed(spark, root)
    v = F.col("view_count_n")
    like_rate = F.when(v != 0, F.col("likes_n") / v).otherwise(F.lit(0.0))
    cube = rows.groupBy(
        F.col("flag").alias("is_trending"),
        F.hour("published_at").alias("hour"),
        F.weekday("published_at").alias("wd"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v.cast("double")).alias("sv"),
        F.sum(like_rate).alias("sl"),
        F.sum(F.log1p(v.cast("double"))).alias("slog"),
    )

    def roll(dim: str, bucket) -> DataFrame:
        g = cube.groupBy("is_trending", bucket.alias("bucket"), F.col(dim).alias("_order")).agg(
            F.sum("n").alias("n"), F.sum("sv").alias("sv"), F.sum("sl").alias("sl"), F.sum("slog").alias("slog")
        )
        return g.select(
            "is_trending",
            F.lit(dim if dim == "hour" else "weekday").alias("dimension"),
            "bucket",
            F.col("n").cast("long").alias("rows"),
            (F.col("sv") / F.col("n")).alias("mean_views"),
            (F.col("sl") / F.col("n")).alias("mean_like_rate"),
            (F.col("slog") / F.col("n")).alias("mean_log_views"),
        )

    names = F.array(*[F.lit(n) for n in parse.WEEKDAY_NAMES])
    return roll("hour", F.col("hour").cast("string")).unionByName(
        roll("wd", F.element_at(names, F.col("wd") + 1))
    )


def publish_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """24 one-hour bins per class, empty bins included, with densities."""
    rows = _flagged_parsed(spark, root)
    counts = rows.groupBy(F.col("flag").alias("is_trending"), F.hour("published_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    classes = counts.groupBy("is_trending").agg(F.sum("rows").alias("_class"))
    grid = classes.select("is_trending", "_class", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["is_trending", "hour"], "left").select(
        "is_trending",
        F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) / F.col("_class")).alias("density"),
    )


def period_class_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Time period x class counts, periods in day order, empty periods kept."""
    rows = _flagged_parsed(spark, root)
    counts = rows.groupBy(parse.time_period(F.hour("published_at")).alias("time_period")).agg(
        F.count_if(F.col("flag") == 0).alias("ordinary"), F.count_if(F.col("flag") == 1).alias("trending")
    )
    order = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PERIODS)], "position int, time_period string")
    return order.join(counts, "time_period", "left").select(
        "position",
        "time_period",
        F.coalesce("ordinary", F.lit(0)).cast("long").alias("ordinary"),
        F.coalesce("trending", F.lit(0)).cast("long").alias("trending"),
        (F.coalesce("ordinary", F.lit(0)) + F.coalesce("trending", F.lit(0))).cast("long").alias("total"),
    )


def scatter_sample(spark: SparkSession, root: str, per_class: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded sample of up to ``per_class`` distinct rows per class for scatter plots."""
    raw = tables.videos(spark, root)
    typed = cleaning.with_typed(raw.withColumn("_row_key", cleaning.row_key()))
    points = typed.where(F.col("flag").isNotNull() & F.col("published_at").isNotNull()).select(
        "_row_key",
        "video_id",
        F.col("flag").alias("is_trending"),
        text.title_length("title").alias("title_length"),
        F.log1p(F.col("view_count_n").cast("double")).alias("log_views"),
        F.size(text.trimmed_tags("tags", r"\|", nan_is_missing=False)).cast("int").alias("tag_count"),
    )
    return sample_per_group(points.distinct(), "is_trending", per_class, seed, ["_row_key"]).drop("_row_key")


def _valid_typed(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    return cleaning.typed_snapshots(tables.videos(spark, root), list(columns))


def channel_concentration(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1, 10, 100)) -> DataFrame:
    """Share of rows and views held by the top 1, 10 and 100 channels."""
    typed = _valid_typed(spark, root, "channel_id", "view_count")
    per = typed.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("view_count").alias("views")
    )
    totals = per.agg(
        F.sum("rows").alias("all_rows"), F.sum("views").alias("all_views"), F.count(F.lit(1)).alias("channels")
    )
    largest = max(sizes)
    top = per.orderBy(F.desc("rows"), F.asc("channel_id")).limit(largest)
    top = top.withColumn("_rn", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("channel_id"))))
    agg = top.agg(
        *[F.sum(F.when(F.col("_rn") <= n, F.col("rows"))).alias(f"r{n}") for n in sizes],
        *[F.sum(F.when(F.col("_rn") <= n, F.col("views"))).alias(f"v{n}") for n in sizes],
    )
    structs = [
        F.struct(
            F.lit(n).cast("int").alias("top_n"),
            (F.coalesce(F.col(f"r{n}"), F.lit(0)) / F.col("all_rows")).alias("row_share"),
            F.try_divide(F.coalesce(F.col(f"v{n}"), F.lit(0)).cast("double"), F.col("all_views").cast("double")).alias("view_share"),
            F.col("channels").cast("long").alias("channels"),
        )
        for n in sizes
    ]
    # Both sides are single-row aggregates.
    joined = agg.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k")
    return joined.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def description_signal_rates(spark: SparkSession, root: str, link_pattern: str = text.LINK_PATTERN) -> DataFrame:
    """Share of descriptions with a link, a chapter time, and mean keyword count, by class."""
    d = F.col("description")
    missing = parse.is_missing_text(d)
    typed = _valid_typed(
        spark,
        root,
        "is_trending",
        F.when(missing, 0).otherwise(text.desc_has_link(d, link_pattern)).alias("link"),
        F.when(missing, 0).otherwise(text.desc_has_timestamp(d)).alias("timestamp"),
        F.when(missing, 0).otherwise(text.desc_keyword_count(d)).alias("keywords"),
        text.desc_length(d, blank_is_missing=True).alias("length"),
    )
    return typed.groupBy("is_trending").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("link").alias("link_share"),
        F.avg("timestamp").alias("timestamp_share"),
        F.avg("keywords").alias("mean_keyword_count"),
        F.avg("length").alias("mean_desc_length"),
    )


def title_signal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Title length, uppercase ratio, punctuation and tag-in-title share by class."""
    tags = text.trimmed_tags("tags", r"[,|]", nan_is_missing=False)
    typed = _valid_typed(
        spark,
        root,
        "is_trending",
        text.title_length("title").alias("length"),
        text.upper_ratio("title").alias("upper"),
        text.has_punct("title").alias("punct"),
        text.tags_in_title(tags, "title").alias("tag_in_title"),
    )
    return typed.groupBy("is_trending").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("length").alias("mean_title_length"),
        F.avg("upper").alias("mean_upper_ratio"),
        F.avg("punct").alias("punct_share"),
        F.avg("tag_in_title").alias("tag_in_title_share"),
    )


def channel_name_signals(spark: SparkSession, root: str) -> DataFrame:
    """Channel-name signals by class: share of names with a digit or a special
    character (& @ # $ % - _), mean name length, and the mean log views of rows
    whose channel name has or lacks each signal.

    A missing channel name has neither signal and no length; negative view
    counts have no log views.
    """
    typed = _valid_typed(spark, root, "is_trending", "channel_title", "view_count")
    name = F.col("channel_title")
    digit = F.coalesce(text.channel_has_digit(name), F.lit(0))
    special = F.coalesce(text.channel_has_special(name), F.lit(0))
    lv = F.when(F.col("view_count") >= 0, F.log1p(F.col("view_count").cast("double")))
    return typed.groupBy("is_trending").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(digit).alias("digit_share"),
        F.avg(special).alias("special_share"),
        F.avg(text.channel_name_len(name)).alias("mean_name_length"),
        F.avg(F.when(digit == 1, lv)).alias("mean_log_views_with_digit"),
        F.avg(F.when(digit == 0, lv)).alias("mean_log_views_without_digit"),
        F.avg(F.when(special == 1, lv)).alias("mean_log_views_with_special"),
        F.avg(F.when(special == 0, lv)).alias("mean_log_views_without_special"),
    )


def _trending_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per video and trending day: the largest view count and the publish time."""
    typed = _valid_typed(spark, root, "video_id", "trending_day", "view_count", "published_at")
    typed = typed.where(F.col("video_id").isNotNull() & F.col("trending_day").isNotNull())
    return typed.groupBy("video_id", "trending_day").agg(
        F.max("view_count").alias("views"), F.min("published_at").alias("_pub")
    )


def trending_spells(spark: SparkSession, root: str) -> DataFrame:
    """How long videos stay on the trending list: each unbroken run of trending days.

    A video has at most one row per calendar day here, so its windows are bounded.
    """
    by_day = Window.partitionBy("video_id").orderBy("trending_day")
    # Consecutive days less their position in the video's list give the same date.
    run = F.date_sub("trending_day", F.row_number().over(by_day))
    spells = (
        _trending_days(spark, root)
        .withColumn("_run", run)
        .groupBy("video_id", "_run")
        .agg(
            F.min("trending_day").alias("first_day"),
            F.max("trending_day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min_by("views", "trending_day").alias("first_views"),
            F.max_by("views", "trending_day").alias("last_views"),
        )
    )
    w = Window.partitionBy("video_id").orderBy("first_day")
    return spells.select(
        "video_id",
        F.row_number().over(w).alias("spell_no"),
        "first_day",
        "last_day",
        "days",
        (F.datediff("first_day", F.lag("last_day").over(w)) - 1).alias("gap_days"),
        "first_views",
        "last_views",
    )


def snapshot_view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day view growth of each video across its trending snapshots.

    After the (video, day) aggregation a video has at most one row per
    calendar day, so the per-video window is bounded by the number of days.
    """
    per_day = _trending_days(spark, root)
    w = Window.partitionBy("video_id").orderBy("trending_day")
    return per_day.select(
        "video_id",
        "trending_day",
        F.lag("trending_day").over(w).alias("prev_day"),
        "views",
        (F.col("views") - F.lag("views").over(w)).alias("view_delta"),
        F.datediff("trending_day", F.to_date(F.min("_pub").over(Window.partitionBy("video_id")))).alias(
            "days_since_publish"
        ),
    )


def approx_views_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per-channel view-count quantiles from a mergeable sketch (rank error 1/accuracy)."""
    typed = _valid_typed(spark, root, "channel_id", "view_count")
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return typed.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel_id",
        "n",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )
