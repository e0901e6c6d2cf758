"""Saved model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewcast.sources import reports, tables


def model_report_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics parsed from the newest saved report."""
    return reports.latest_report_metrics(tables.report_lines(spark, root))
