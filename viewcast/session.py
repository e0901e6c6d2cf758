"""Session helpers: a local session for tests and scripts, and lineage cutting."""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "viewcast") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    The SparkContext's own setting wins; otherwise the session or context
    configuration is read and installed on the context.  Returns None when
    nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own tables, under a location the cluster shares.

    The checkpoint folder (``spark.checkpoint.dir``) is used when set.  Without it,
    a local session uses the SQL warehouse folder and a cluster raises an error.
    """
    base = checkpoint_dir(spark) or _local_only(spark, spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/viewcast/{purpose}-{uuid.uuid4().hex[:12]}"


def _local_only(spark: SparkSession, value: str | None = None) -> str | None:
    """``value`` in a local session; on a cluster, an error that names the missing setting."""
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    return value


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages reuse it and lost executors
    do not force a recompute from the source.

    Uses ``checkpoint()`` into the shared checkpoint folder when one is set,
    otherwise, in a local session only, falls back to a disk-backed persist.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    _local_only(df.sparkSession)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def even_parts(df: DataFrame, rows_per_part: int = 250_000) -> DataFrame:
    """Materialise ``df`` like :func:`cut_lineage`, with about ``rows_per_part`` rows in a partition at most.

    For tables that a model is trained on: each pass reads a whole partition in one task, and the number of
    partitions of the source files need not grow with their rows.
    """
    df = cut_lineage(df)
    parts = df.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("rows"), F.count(F.lit(1)).alias("n")).first()
    if (parts.largest or 0) <= rows_per_part:
        return df
    return cut_lineage(df.repartition(max(parts.n, -(-parts.rows // rows_per_part))))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``viewcast`` importable in executor Python workers (like ``--py-files``).

    Operators that run pandas code on executors call this before planning.
    The package is zipped once per SparkContext on the Spark driver and added
    with ``addPyFile``; a cluster that installs the package already is
    unaffected.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc) if sc._jsc is not None else id(sc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="viewcast-pyfiles-"), "viewcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
