"""Access to the Parquet tables of a dataset folder.

Every job takes ``root``, the folder holding one ``<name>.parquet`` per table,
so the same code runs on a laptop copy and on the cluster's copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw snapshot feed: everything arrives as text except the category id.
VIDEOS_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("trending_date", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("view_count", T.StringType()),
        T.StructField("likes", T.StringType()),
        T.StructField("comment_count", T.StringType()),
        T.StructField("comments_disabled", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_trending", T.StringType()),
    ]
)

VIDEO_COLUMNS = [f.name for f in VIDEOS_SCHEMA.fields]

CATEGORIES_SCHEMA = T.StructType(
    [T.StructField("category_id", T.IntegerType()), T.StructField("category_name", T.StringType())]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("is_significant", T.BooleanType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns are fixed at the source."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_files(
    spark: SparkSession, source_dir: str, file_glob: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """The Parquet files of ``source_dir`` whose name fits ``file_glob`` as a stream.

    Like a table, each can be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Braces make any name a pattern: Spark lists what fits a pattern, but takes a plain path for a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}")


def videos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "videos", VIDEOS_SCHEMA)


def video_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_categories", CATEGORIES_SCHEMA)


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log", PREDICTION_LOG_SCHEMA)


def model_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_terms", MODEL_TERMS_SCHEMA)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail before planning when an input lacks a column the job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def alias_column(df: DataFrame, preferred: str, fallbacks: list[str]) -> DataFrame:
    """Expose ``preferred`` under its name, taking the first present fallback name."""
    if preferred in df.columns:
        return df
    for name in fallbacks:
        if name in df.columns:
            return df.withColumnRenamed(name, preferred)
    raise ValueError(f"none of {[preferred, *fallbacks]} present")
