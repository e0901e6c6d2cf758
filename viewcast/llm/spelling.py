"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word, with a mark at its end, is rotated to each of its letters (permuterm).  Behind the rotated
letter lies the rest of the word, so all words that agree but for that one letter share the rest as
a prefix, and a word that lacks the letter is that prefix as a whole.  Sorting the rotations puts
them next to each other; words that are near each other are never looked for in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcast.session import cut_lineage

#: Marks the end of a word in its rotations; words must not contain it.
END = "\x1f"


def rotations(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` for each shared prefix (``rest``) that the word's rotations lead to.

    ``letter`` is the one left out behind the prefix, or null where the prefix is the whole word.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word")))
    turned = words.select("word", "n", at.alias("at"))
    left, right = F.expr("left(word, at)"), lambda skip: F.expr(f"substring(word, at + {1 + skip})")
    both = F.array(
        F.struct(F.concat(right(0), F.lit(END), left).alias("rest"), F.lit(None).cast("string").alias("letter")),
        F.struct(F.concat(right(1), F.lit(END), left).alias("rest"), F.expr("substring(word, at + 1, 1)").alias("letter")),
    )
    return turned.select("word", "n", F.inline(both)).where("letter IS NULL OR letter <> ''")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``near``, the most frequent near word, for each word that has one.

    Reads ``word`` (unique) and ``n``.  A prefix is shared by at most one whole word and one word for each
    letter of the alphabet.  A letter that repeats the one before it gives the same shorter word
    as that one, so it is not counted again: the letter before is the last of the prefix.
    """
    shared = Window.partitionBy("rest").orderBy(F.desc("n"), "word")
    group = shared.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = F.col("letter").isNull()
    again = F.coalesce(F.col("letter") == F.expr("right(rest, 1)"), F.lit(False))
    entry = F.struct("n", "word", whole.alias("whole"), again.alias("again"))
    seen = rotations(words).select(
        "word",
        whole.alias("whole"),
        again.alias("again"),
        F.count(F.lit(1)).over(group).alias("all"),
        F.count_if(whole).over(group).alias("wholes"),
        F.count_if(again).over(group).alias("agains"),
        # At most two entries do not count for a word: its own and one that repeats a letter.
        F.array(*[F.nth_value(entry, k).over(group) for k in (1, 2, 3)]).alias("top"),
    )
    counted = F.expr(
        "filter(top, x -> x.word <> word AND NOT (x.whole AND again) AND NOT (x.again AND whole))[0]"
    )
    others = F.col("all") - 1 - F.when(F.col("whole"), F.col("agains")).when(F.col("again"), F.col("wholes")).otherwise(0)
    found = seen.where("all > 1").select("word", others.alias("others"), counted.alias("best")).where("others > 0")
    # The smallest of (-n, word) is the most frequent, and of equals the first in code-point order.
    best = F.min(F.struct((-F.col("best.n")).alias("minus"), F.col("best.word").alias("word")))
    return found.groupBy("word").agg(F.sum("others").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus")).alias("near_n")
    )


def variant_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """The usual form of every word that looks like a variant of it.

    Reads ``word`` and ``n`` (its occurrences).  Returns for each word ``n``, ``n_near`` (words that differ by
    one letter), ``form`` (the most frequent of them, the first in code-point order among equals, if
    it occurs at least ``ratio`` times as often; else null), ``form_n`` and ``root`` (where
    following the forms ends; a word without a form is its own root).

    Rows with a null word or count are left out, rows of the same word are added up, and an empty table
    gives an empty result.  Counts at least double along a chain of forms (``ratio`` must be
    above 1), so chains are short; each round of joins halves them.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, so that forms cannot lead in a circle")
    given = words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    given = cut_lineage(given)
    usual = F.col("near_n") >= F.lit(ratio) * F.col("n")
    formed = cut_lineage(
        given.join(near_words(given), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("near")).alias("form"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        )
    )
    steps = cut_lineage(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            break
        steps = cut_lineage(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
