"""Metric text reports and JSON coefficient reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM_STRUCT = T.StructType(
    [
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("is_significant", T.BooleanType()),
    ]
)
COEFFICIENT_REPORT_SCHEMA = T.StructType(
    [T.StructField("coefficients", T.MapType(T.StringType(), TERM_STRUCT))]
)


def write_coefficient_report(terms: DataFrame, path: str, extra: dict[str, float] | None = None) -> None:
    """One JSON object ``{"coefficients": {variable: {...}}, ...extra}``.

    The coefficient table has one row per design column (bounded by the model
    width), so gathering it into one document is safe.
    """
    doc = terms.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct("variable", F.struct("coefficient", "std_err", "p_value", "is_significant"))
            )
        ).alias("coefficients")
    )
    for k, v in (extra or {}).items():
        doc = doc.withColumn(k, F.lit(v))
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_coefficient_report(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a coefficient report back to one row per variable."""
    doc = spark.read.schema(COEFFICIENT_REPORT_SCHEMA).json(path)
    return doc.select(F.explode("coefficients").alias("variable", "t")).select(
        "variable", "t.coefficient", "t.std_err", "t.p_value", "t.is_significant"
    )


def read_report_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Saved metric text files as (path, modified_at, line_no, line) rows."""
    files = spark.read.option("wholetext", True).text(path_glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        "value",
    )
    return files.select(
        "path", "modified_at", F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line")
    ).select("path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def latest_report_metrics(lines: DataFrame) -> DataFrame:
    """'Key: value' lines of the newest report (greatest modified_at, then greatest path)."""
    newest = lines.agg(F.max_by("path", F.struct("modified_at", "path"))).scalar()
    chosen = lines.where(F.col("path") == newest).dropDuplicates(["path", "line_no"])
    pos = F.instr("line", ":")
    key = F.trim(F.expr("substring(line, 1, instr(line, ':') - 1)"))
    value = F.trim(F.expr("substring(line, instr(line, ':') + 1)"))
    return chosen.where(pos > 0).select("path", key.alias("key"), value.alias("value")).where(F.col("key") != "").select(
        "path", "key", "value", F.col("value").try_cast("double").alias("value_num")
    )


def metric_history(lines: DataFrame) -> DataFrame:
    """How each metric changed from report to report.

    ``lines`` are those of ``read_report_files``.  A metric line has one colon and doesn't begin with ``=``; the
    metric's name is in lower case with ``_`` for spaces and without ``_score``, and ``auc`` for all
    spellings of the area under the ROC curve.  Lines without a number are ignored, and the last
    line of a metric counts.  ``previous_value`` is the metric's in the latest earlier report that has it
    (by time, then path), which need not be the report before.
    """
    text = F.trim("line")
    parts = F.split(text, ":")
    name = F.replace(F.replace(F.lower(F.trim(parts[0])), F.lit(" "), F.lit("_")), F.lit("_score"), F.lit(""))
    metric = F.when(name.contains("roc") | name.contains("auc"), "auc").otherwise(name)
    found = lines.where(~text.startswith("=") & (F.size(parts) == 2)).select(
        "path", "modified_at", "line_no", metric.alias("metric"), F.trim(parts[1]).try_cast("double").alias("value")
    )
    found = found.where("metric <> '' AND value IS NOT NULL")
    last = found.groupBy("path", "modified_at", "metric").agg(F.max_by("value", "line_no").alias("value"))
    before = F.lag("value").over(Window.partitionBy("metric").orderBy("modified_at", "path"))
    return last.withColumn("previous_value", before).withColumn("change", F.col("value") - F.col("previous_value"))
