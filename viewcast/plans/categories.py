"""Category lookups and category-level counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcast.functions import parse
from viewcast.operators.joins import broadcast_if_small
from viewcast.sources import tables


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The id -> name lookup, broadcast after a size check."""
    return broadcast_if_small(tables.video_categories(spark, root))


def with_category_name(df: DataFrame, lookup: DataFrame, id_col: str, default: Column) -> DataFrame:
    """Left lookup join adding ``category``: the name, else ``default``."""
    lk = lookup.select(F.col("category_id").alias("_lk_id"), F.col("category_name").alias("_lk_name"))
    named = df.join(lk, df[id_col] == lk["_lk_id"], "left")
    return named.withColumn("category", F.coalesce(F.col("_lk_name"), default)).drop("_lk_id", "_lk_name")


def _id_label(id_col: str) -> Column:
    return F.concat(F.lit("ID: "), F.col(id_col).cast("string"))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per category name and class, with shares and ranks inside the class."""
    raw = tables.videos(spark, root)
    rows = raw.select(parse.flag("is_trending").alias("is_trending"), "categoryId").where(
        F.col("is_trending").isNotNull() & F.col("categoryId").isNotNull()
    )
    # Aggregate by id first (the lookup join then touches one row per id).
    per_id = rows.groupBy("is_trending", "categoryId").agg(F.count(F.lit(1)).alias("rows"))
    named = with_category_name(per_id, category_lookup(spark, root), "categoryId", _id_label("categoryId"))
    per = named.groupBy("category", "is_trending").agg(F.sum("rows").alias("rows"))
    cls = Window.partitionBy("is_trending")
    return per.select(
        "category",
        "is_trending",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.sum("rows").over(cls)).alias("share"),
        F.row_number().over(cls.orderBy(F.desc("rows"), F.asc("category"))).cast("int").alias("rank"),
    )


def top_categories_with_others(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Top ``k`` categories by trending rows plus one 'Others' row for the rest."""
    raw = tables.videos(spark, root)
    rows = raw.select("categoryId").where((parse.flag("is_trending") == 1) & F.col("categoryId").isNotNull())
    per_id = rows.groupBy("categoryId").agg(F.count(F.lit(1)).alias("rows"))
    named = with_category_name(per_id, category_lookup(spark, root), "categoryId", _id_label("categoryId"))
    per = named.groupBy("category").agg(F.sum("rows").alias("rows"))
    # One row per category name: a small table.
    ranked = per.withColumn("_rn", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("category"))))
    folded = ranked.groupBy(F.when(F.col("_rn") <= k, F.col("category")).otherwise(F.lit("Others")).alias("category")).agg(
        F.sum("rows").alias("rows")
    )
    return folded.select(
        "category",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
    )


def unmapped_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """Category ids seen in videos without a name, with their raw row counts."""
    raw = tables.videos(spark, root)
    per_id = raw.where(F.col("categoryId").isNotNull()).groupBy(F.col("categoryId").alias("category_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_id.join(category_lookup(spark, root), "category_id", "left_anti")


def category_name_reverse_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One id per category name: the largest, with the number of ids sharing the name."""
    cats = tables.video_categories(spark, root)
    return cats.groupBy("category_name").agg(
        F.max("category_id").alias("category_id"), F.count(F.lit(1)).cast("int").alias("ids")
    )
