"""Reports over a fitted regression's coefficient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.operators.ranking import top_k
from viewcast.session import work_dir
from viewcast.sources import reports, tables


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return tables.model_terms(spark, root).where(F.col("variable") != "Intercept")


def coefficient_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the largest absolute coefficient, intercept excluded."""
    terms = _terms(spark, root).withColumn("abs_coefficient", F.abs("coefficient"))
    top = top_k(terms, k, [F.desc("abs_coefficient"), F.asc("variable")])
    return top.select(
        "rank",
        "variable",
        "coefficient",
        "abs_coefficient",
        F.when(F.col("coefficient") > 0, "positive").when(F.col("coefficient") < 0, "negative").otherwise("zero").alias("direction"),
        "is_significant",
    )


def significant_variables(spark: SparkSession, root: str, k: int = 10, alpha: float = 0.05) -> DataFrame:
    """Up to ``k`` significant terms with the smallest p-values."""
    terms = _terms(spark, root).where(F.col("p_value") < alpha)
    return top_k(terms, k, [F.asc("p_value"), F.asc("variable")]).select("rank", "variable", "coefficient", "p_value")


def volcano_points(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Coefficient against -log10(p + 1e-10) per term."""
    return _terms(spark, root).select(
        "variable",
        "coefficient",
        (-F.log10(F.col("p_value") + F.lit(1e-10))).alias("neg_log10_p"),
        F.when(F.col("p_value") < alpha, "significant").otherwise("not significant").alias("flag"),
    )


def variable_group(name: F.Column) -> F.Column:
    """Group of a term by the first matching name rule."""
    return (
        F.when(name.contains("category"), "category")
        .when(name.contains("period"), "period")
        .when(name.contains("title"), "title")
        .when(name.contains("channel"), "channel")
        .when(name.contains("desc") | name.contains("tag"), "content")
        .when(name.contains("weekend"), "time")
        .when(name.contains("Intercept"), "intercept")
        .otherwise("other")
    )


def variable_group_counts(spark: SparkSession, root: str) -> DataFrame:
    terms = tables.model_terms(spark, root)
    return terms.groupBy(variable_group(F.col("variable")).alias("group_name")).agg(
        F.count(F.lit(1)).alias("terms"), F.count_if(F.col("is_significant")).alias("significant")
    )


def coefficient_report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the coefficient table as a nested JSON report and return it read back as rows."""
    out_dir = out_dir or work_dir(spark, "coefficient-report")
    terms = tables.model_terms(spark, root)
    path = f"{out_dir}/coefficients.json"
    reports.write_coefficient_report(terms, path)
    return reports.read_coefficient_report(spark, path)
