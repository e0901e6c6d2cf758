"""Chat formatting by perspective rotation: each participant in turn becomes the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.operators.ranking import global_rank


def rotate_perspectives(
    turns: DataFrame, instruction_roles: tuple[str, ...] = ("system",), part_turns: int = 64
) -> DataFrame:
    """Render every conversation once per participant, with that speaker as the assistant.

    Reads ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.  Returns ``conv_id``,
    ``speaker``, ``part``, ``text``, ``turns``, ``train_turns`` and ``mask``: the character
    spans (``start``, 0-based, and ``length``) of the speaker's own turns with their end
    marks, on which a model is trained.  The other speakers become users, named by role.
    ``instruction_roles`` are no participants: their turns stay as they are in every rendering.

    A rendering is split into parts of ``part_turns`` turns, in order, so that a conversation
    of any length needs no more memory than a part; most conversations have one part.
    Turns are ordered by turn number, then role and text, nulls first; repeated rows stay.  A null
    role speaks as ``unknown``, a null text is an empty turn.  A conversation without
    participants is rendered once with a null ``speaker`` and an empty mask.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ranked = global_rank(said, [F.col(c) for c in ("conv_id", "turn", "role", "text")])
    speakers = ranked.groupBy("conv_id", "role").agg(F.min("rank").alias("first"))
    instruction = F.col("role").isin(*instruction_roles) if instruction_roles else F.lit(False)
    casts = speakers.groupBy("conv_id").agg(
        F.min("first").alias("first"), F.sort_array(F.collect_set(F.when(~instruction, F.col("role")))).alias("cast")
    )
    parts = (
        ranked.join(casts.select(F.col("conv_id").alias("cid"), "first"), F.col("conv_id").eqNullSafe(F.col("cid")))
        .withColumn("part", F.floor((F.col("rank") - F.col("first")) / part_turns))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias("said"))
    )
    views = parts.join(
        casts.select(F.col("conv_id").alias("cid"), "cast"), F.col("conv_id").eqNullSafe(F.col("cid"))
    ).select("conv_id", "part", "said", F.explode_outer("cast").alias("speaker"))

    own = lambda s: F.coalesce(s["role"] == F.col("speaker"), F.lit(False))
    head = lambda s: (
        F.when(own(s), F.lit("<|assistant|>\n"))
        .when(s["role"].isin(*instruction_roles) if instruction_roles else F.lit(False), F.concat(F.lit("<|"), s["role"], F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user name="), s["role"], F.lit("|>\n")))
    )
    end = F.lit("<|end|>\n")
    lines = F.transform("said", lambda s: F.struct(head(s).alias("head"), F.concat(s["text"], end).alias("body"), own(s).alias("own")))
    length = lambda s: F.length(s["head"]) + F.length(s["body"])
    # Parts are short, so summing the lengths before each turn anew is cheap.
    spans = F.transform(
        "lines",
        lambda s, i: F.struct(
            (F.aggregate(F.slice("lines", F.lit(1), i), F.lit(0), lambda a, x: a + length(x)) + F.length(s["head"])).alias("start"),
            F.length(s["body"]).alias("length"),
            s["own"].alias("own"),
        ),
    )
    mask = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"], s["length"]))
    return views.withColumn("lines", lines).select(
        "conv_id",
        "speaker",
        F.col("part").cast("int").alias("part"),
        F.array_join(F.transform("lines", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
        F.size("lines").alias("turns"),
        F.size(F.filter("lines", lambda s: s["own"])).alias("train_turns"),
        mask.alias("mask"),
    )
