"""Mixing text sources to target weights.

Every source gets a budget of words from its weight.  Its documents are put in a
reproducible random order (a seeded hash of the id) and taken in that order until the
budget is spent, starting over when a source has fewer words than its budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.operators.ranking import global_rank
from viewcast.llm.columns import free_names
from viewcast.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Word budget of every source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code point
    order, null last, take the ``weights`` in turn.  Together they get ``share`` times all
    words; no source gets more than ``max_repeats`` times its own, and what it cannot take is
    shared among the others by weight until no budget is above its ceiling.
    Adds ``weight`` and ``target``.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "rank")
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    ranked = cut_lineage(
        ranked.select(
            "source",
            "source_size",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
            (F.col("source_size") * max_repeats).alias("ceiling"),
        )
    )
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        # Only three totals reach the Spark driver; a source that is full once stays full.
        full = F.col("ceiling") <= F.col("weight") * per_weight
        spent, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("ceiling"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        level = (share * words - (spent or 0.0)) / open_weight
        if level <= per_weight:
            break
        per_weight = level
    return ranked.withColumn("target", F.least("ceiling", F.col("weight") * F.lit(per_weight))).drop("ceiling")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    bucket_bits: int = 12,
) -> DataFrame:
    """How many words the mix takes from each document.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns ``doc_id``,
    ``source``, ``size`` (words of the text), ``source_size``, ``target`` and ``taken``.
    ``taken`` counts repeats: ``floor(taken / size)`` whole passes and, for the one document
    of a source at which the budget ends, the first ``taken mod size`` words once more, so a
    source's ``taken`` adds up to its rounded target.

    The prefix sums are two-level: word totals per hash range of a source, then a running sum
    over the documents of the single range in which the budget ends.  A source with a third
    of all rows is therefore never sorted in one task.  Null texts have size 0, a null source
    is a source of its own, repeated rows count as often as they occur, and an empty table
    gives an empty result.  Ties of the hash are ordered by id and size.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    ).withColumn("bucket", F.shiftrightunsigned("key", 64 - bucket_bits))
    ranges = cut_lineage(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeats
    )
    budget = F.round("target").cast("long")
    plan = targets.select(
        F.col("source").alias("plan_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("passes"),
    ).withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    last_range = (
        ranges.withColumn("before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("source").alias("cut_source"), F.col("bucket").alias("cut"), "before")
    )
    # One row per source, written first: both joins below can then split a large source.
    plan = cut_lineage(
        plan.join(last_range, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    )
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    out = ["doc_id", "source", "size", "source_size", "target"]
    whole = planned.where(F.col("cut").isNull() | (F.col("bucket") != F.col("cut"))).select(
        *out,
        (F.col("size") * (F.col("passes") + F.when(F.col("bucket") < F.col("cut"), 1).otherwise(0))).alias("taken"),
    )
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("rest") - F.col("before") - (F.sum("size").over(order) - F.col("size"))
    # Joined by range too, so that a large source is not gathered for its one border range.
    border = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("bucket") == F.col("cut")))
    border = border.withColumn("left", left).select(
        *out,
        (F.col("size") * F.col("passes") + F.greatest(F.lit(0), F.least("size", "left"))).alias("taken"),
    )
    return whole.unionByName(border)


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for each whole pass
    over a text, and one with its first words where the budget ends inside it.

    ``doc_id`` must be unique.  Documents that the mix does not take, or that have no words,
    are left out.
    """
    own_id, own_size, own_taken, copy = free_names(docs, "mix_id", "mix_size", "mix_taken", "copy")
    size, taken = F.col(own_size), F.col(own_taken)
    plan = mix.where(F.col("taken") > 0).select(
        F.col("doc_id").alias(own_id), F.col("size").alias(own_size), F.col("taken").alias(own_taken)
    )
    part = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), (taken % size).cast("int")),
        "",
    )
    copies = F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))
    rows = docs.join(plan, F.col("doc_id") == F.col(own_id)).withColumn(copy, F.explode(copies))
    whole = F.col(copy) * size <= taken
    changed = {"text": F.when(whole, F.col("text")).otherwise(part)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(whole, F.col("n_chars")).otherwise(F.length(part))
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])
