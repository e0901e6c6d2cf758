"""Shared fixtures: one local Spark session, dataset folders, DuckDB views, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

PROJECT_TABLES = ["videos", "video_categories", "prediction_log", "score_requests", "model_terms", "report_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from viewcast.session import local_session

    s = local_session(cores=4, shuffle_partitions=8, app="viewcast-tests")
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None and s.conf.get("spark.checkpoint.dir", None) is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewcast-test-ckpt-"))
    os.environ.setdefault("PYTHONPATH", ROOT)
    yield s


def duck(scale_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "inf" if math.isinf(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-7, label: str = "") -> None:
    """Multiset equality with floats compared to a relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{label}: width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
                if math.isinf(float(x)) or math.isinf(float(y)):
                    assert float(x) == float(y), f"{label}: {ra} vs {re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"{label}: {ra} vs {re_}"
            else:
                assert x == y, f"{label}: {ra} vs {re_}"
