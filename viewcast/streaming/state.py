"""Bucketed, versioned state tables written by ``foreachBatch``.

A state table is split into a fixed number of buckets by a hash of some key
columns.  Batch ``b`` rewrites only the buckets its rows touch, into
``<path>/v=<b>/bucket=<i>``, each computed from the newest version of that
bucket written before ``b`` plus the batch's rows; every other bucket stays
where it is.  Readers take, per bucket, the newest complete version.

* Replaying a batch after a failure rewrites the same version with the same
  content (idempotent); a version without ``_SUCCESS`` is never read.
* Bucketing a time-keyed state by its day column keeps the rewrite small when
  rows arrive roughly in time order: a batch touches one or two buckets
  whatever the size of the table.
* The bucket count is part of the table layout and must stay the same for the
  life of a state folder.
* Merges only add or replace rows, so a touched bucket is never empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BUCKETS = 64


def bucket_of(columns: list[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of a row (nulls hash like any other value)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest_per_bucket(spark: SparkSession, path: str, before: int | None) -> dict[int, int]:
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return {}
    complete = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                complete.add(v)
    newest: dict[int, int] = {}
    for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, "v=*/bucket=*")) or []:
        v = int(st.getPath().getParent().getName()[2:])
        if v in complete:
            b = int(st.getPath().getName()[len("bucket="):])
            newest[b] = max(newest.get(b, v), v)
    return newest


def read_state(
    spark: SparkSession, path: str, schema: StructType, before: int | None = None,
    buckets: Iterable[int] | None = None,
) -> DataFrame:
    """Rows of the newest complete version of each bucket (optionally only versions
    older than ``before``, optionally only the given buckets); empty if none."""
    newest = _newest_per_bucket(spark, path, before)
    wanted = sorted(newest) if buckets is None else sorted(b for b in set(buckets) if b in newest)
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/v={newest[b]}/bucket={b}" for b in wanted])


def touched_buckets(part: DataFrame, columns: list[str], buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Bucket numbers present in ``part`` (at most ``buckets`` values reach the driver)."""
    return sorted(r[0] for r in part.select(bucket_of(columns, buckets).alias("b")).distinct().collect())


def write_state(df: DataFrame, path: str, version: int, columns: list[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Write ``df`` as version ``version`` of the buckets it holds."""
    df.withColumn("bucket", bucket_of(columns, buckets)).write.partitionBy("bucket").mode("overwrite").parquet(
        f"{path}/v={version}"
    )


def merge_state(
    spark: SparkSession,
    path: str,
    schema: StructType,
    part: DataFrame,
    columns: list[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Fold the partial rows ``part`` into the state: ``combine(previous rows of the
    touched buckets UNION part)`` becomes version ``batch_id`` of those buckets.

    ``combine`` must keep the bucket columns of its input rows (it groups by a key
    that includes them, or by finer keys).
    """
    part = part.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = touched_buckets(part, columns, buckets)
        if not touched:
            return
        prev = read_state(spark, path, schema, before=batch_id, buckets=touched)
        merged = combine(prev.unionByName(part)).select(*schema.fieldNames())
        write_state(merged, path, batch_id, columns, buckets)
    finally:
        part.unpersist()
