"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG = "palabra " * 30_000


def texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, and null, empty, blank and very long texts."""
    rng = random.Random(seed)
    words = ["the", "and", "river", "Été", "stone", "über", "light", "a", "don't", "42", "x-ray", "naïve", "𝔘"]
    prose = lambda k: " ".join(rng.choice(words) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(k))
    passage = prose(40)
    out: list[str | None] = [None, "", " \t\n", "word", LONG, "ß" * 3000]
    for i in range(n - len(out)):
        kind = i % 6
        text = prose(rng.randint(1, 80))
        if kind == 1:
            text = out[rng.randrange(6, len(out))] if len(out) > 6 else text
        elif kind == 2:
            text = f"{text} {passage} {prose(5)}"
        elif kind == 3 and len(out) > 8:
            text = (out[rng.randrange(6, len(out))] or "") + " end"
        out.append(text)
    return out


def documents(spark: SparkSession, rows: list[tuple], clash: tuple[str, ...] = ()) -> DataFrame:
    """Rows of (doc_id, text, source); ``clash`` adds columns whose names operators may use inside."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    return frame.withColumns({c: F.lit("extra") for c in clash}) if clash else frame
