"""Reading raw CSV exports whose text encoding is not known in advance."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewcast.sources.tables import alias_column, require_columns

# Encodings tried in order (Python names, then the Java charset Spark uses).
ENCODINGS = ["utf-8", "latin1", "iso-8859-1", "cp1252", "gbk"]
JAVA_CHARSETS = {"utf-8": "UTF-8", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "cp1252": "windows-1252", "gbk": "GBK"}

# RFC 4180 style: quotes doubled, values kept byte for byte, quoted newlines allowed.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPLACEMENT_CHAR = "�"


BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str, encoding: str = "utf-8", mark: bool = False, file_rows: int = 50_000) -> None:
    """Write CSV files with a header line each; with ``mark`` they begin with a byte order mark, by which
    spreadsheet programs recognise UTF-8.

    A file has at most ``file_rows`` rows, as values with line breaks make one task read it whole.
    """
    if mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.mode("overwrite").option("maxRecordsPerFile", file_rows).options(**CSV_OPTIONS).option("encoding", JAVA_CHARSETS[encoding]).csv(path)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType, encoding: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("encoding", JAVA_CHARSETS[encoding])
        .csv(paths)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def _garbled(schema: T.StructType):
    texts = [F.coalesce(F.instr(F.col(f.name), REPLACEMENT_CHAR) > 0, F.lit(False)) for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return reduce(lambda a, b: a | b, texts, F.lit(False))


def _undecodable(spark: SparkSession, paths: list[str], schema: T.StructType, encoding: str) -> list[str]:
    """The files that ``encoding`` cannot decode.  UTF-8 is judged by the bytes of each line, as a
    valid file may hold a replacement character of its own."""
    if encoding == "utf-8":
        lines = spark.read.text(paths).withColumn("source_file", F.col("_metadata.file_path"))
        bad = lines.where(~F.is_valid_utf8("value"))
    else:
        bad = _read(spark, paths, schema, encoding).where(_garbled(schema))
    return sorted(r[0] for r in bad.select("source_file").distinct().collect())


def header_lines(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their column names; only the first line of each file is looked at."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for r in first.orderBy("file").collect():  # one short line for each file
        names = next(csv.reader([r.header.removeprefix(BYTE_ORDER_MARK)]))
        found.setdefault(tuple(names), []).append(r.file)
    return found


def read_csv_union(
    spark: SparkSession, path: str, schema: T.StructType, required: list[str], fallbacks: dict[str, list[str]] | None = None
) -> DataFrame:
    """One table from UTF-8 CSV files whose columns differ in order and, within limits, in name.

    Columns are matched by name, file by file.  ``fallbacks`` lists other names of a column, which stand in
    where it is absent.  A file that lacks a ``required`` column under all its names stops the job
    before any row is read, with an error that names the column; other missing columns are null.
    Files with the same header are read together.  Columns that ``schema`` does not have are ignored.

    CSV cannot tell an empty string from a missing value: both come back as null.
    """
    parts, kinds = [], {f.name: f.dataType for f in schema.fields}
    for names, files in header_lines(spark, path).items():
        given = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in names])
        part = spark.read.schema(given).options(**CSV_OPTIONS).csv(files)
        for column, others in (fallbacks or {}).items():
            if any(n in names for n in (column, *others)):
                part = alias_column(part, column, others)
        require_columns(part, required)
        value = lambda c, kind: F.when(F.col(c) != "", F.col(c)) if kind == T.StringType() else F.col(c).cast(kind)
        parts.append(part.select(*[(value(c, k) if c in part.columns else F.lit(None).cast(k)).alias(c) for c, k in kinds.items()]))
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))


def read_csv_with_fallback(
    spark: SparkSession, path: str, schema: T.StructType, encodings: list[str] | None = None
) -> DataFrame:
    """Read every CSV file under ``path`` with the first encoding in ``encodings``
    that decodes it.

    Each round reads only the files still undecided and finds, in one
    distributed pass, which of them it cannot decode; only that list of file
    names (not their rows) comes back to the Spark driver.  Adds ``source_file``
    and ``encoding``; files no encoding decodes cleanly are read with the
    first encoding and ``encoding`` null.
    """
    encodings = encodings or ENCODINGS
    first = _read(spark, [path], schema, encodings[0])
    pending = sorted(r[0] for r in first.select("source_file").distinct().collect())
    parts = []
    for enc in encodings:
        if not pending:
            break
        bad = _undecodable(spark, pending, schema, enc)
        clean = [p for p in pending if p not in set(bad)]
        if clean:
            parts.append(_read(spark, clean, schema, enc).withColumn("encoding", F.lit(enc)))
        pending = bad
    if pending:
        parts.append(_read(spark, pending, schema, encodings[0]).withColumn("encoding", F.lit(None).cast("string")))
    return reduce(lambda a, b: a.unionByName(b), parts)
