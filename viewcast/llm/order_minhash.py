"""Document fingerprints by Order MinHash.

A fingerprint changes with the order of a text, not only with its words: each of its parts
hashes the few k-mers with the smallest hashes in the order in which they stand in the text.
All of it is built from SQL array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcast.operators.ranking import global_rank
from viewcast.session import cut_lineage

SPACE = " \t\n\x0b\f\r"
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: Low bits of a k-mer's code, which hold its position in the text.
POSITION = (1 << 26) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _same(a: Column, b: Column) -> Column:
    return a.bitwiseAND(F.lit(~POSITION)) == b.bitwiseAND(F.lit(~POSITION))


def fingerprint(text: Column, k: int = 3, parts_bits: int = 5) -> Column:
    """Order MinHash of a text: sorted integers, one for each part that has k-mers.

    K-mers are runs of ``k`` words, one from each word on; those at the end of the text are shorter, so a
    text of fewer than ``k`` words has some too.  Repeats are numbered, so they count apart.  The hash of a numbered k-mer puts it in one of
    ``2 ** parts_bits`` parts; a part hashes its two smallest k-mers in text order.
    """
    spaced = F.regexp_replace(text, UNSPACED, " $1 ")
    words = F.split(F.btrim(spaced, F.lit(SPACE)), r"[\x20\x09-\x0D]+")

    def code(hashed: Column, position: Column) -> Column:
        return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.bitwiseAND(F.lit(POSITION)))

    def codes(s: Column) -> Column:
        return F.transform(
            s, lambda w, i: code(F.xxhash64(w, *[F.get(s, i + j) for j in range(1, k)]), i.cast("long"))
        )

    def renumber(again: Column) -> Column:
        # Runs of equal k-mers, after their first occurrence; each gets a hash of its number.
        starts = F.filter(
            F.sequence(F.lit(0), F.size(again) - 1), lambda i: (i == 0) | ~_same(F.get(again, i), F.get(again, i - 1))
        )
        run = lambda a, b: F.transform(
            F.slice(again, a + 1, b - a), lambda c, n: code(F.xxhash64(c.bitwiseAND(F.lit(~POSITION)), n), c)
        )
        return _let(starts, lambda st: F.flatten(
            F.transform(st, lambda a, j: run(a, F.coalesce(F.get(st, j + 1), F.size(again))))
        ))

    def numbered(s: Column) -> Column:
        first = F.filter(s, lambda c, i: (i == 0) | ~F.coalesce(_same(F.get(s, i - 1), c), F.lit(False)))
        again = F.filter(s, lambda c, i: (i > 0) & F.coalesce(_same(F.get(s, i - 1), c), F.lit(False)))
        return _let(again, lambda r: F.when(F.size(r) == 0, first).otherwise(F.sort_array(F.concat(first, renumber(r)))))

    part = lambda c: F.shiftrightunsigned(c, 64 - parts_bits)

    def smallest(s: Column) -> Column:
        return F.filter(s, lambda c, i: (i < 2) | (part(F.get(s, i - 2)) != part(c)))

    def tuples(s: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            mate = F.when(part(after) == part(c), after)
            plain = lambda x: x.bitwiseAND(F.lit(~POSITION))
            position = lambda x: x.bitwiseAND(F.lit(POSITION))
            ordered = F.when(position(mate) < position(c), F.xxhash64(plain(mate), plain(c))).otherwise(
                F.xxhash64(plain(c), plain(mate))
            )
            low = ordered.bitwiseAND(F.lit((1 << (32 - parts_bits)) - 1))
            opens = (i == 0) | (part(F.get(s, i - 1)) != part(c))
            return F.when(opens, F.shiftleft(part(c), 32 - parts_bits).bitwiseOR(low))

        return F.filter(F.transform(s, one), lambda x: x.isNotNull())

    picked = _let(words, lambda s: _let(F.sort_array(codes(s)), lambda c: _let(numbered(c), smallest)))
    return F.when(F.length(text) == 0, F.array().cast("array<bigint>")).otherwise(_let(picked, tuples))


def likeness(a: Column, b: Column, parts_bits: int = 5) -> Column:
    """Share of the parts of two fingerprints that agree, from 0 to 1; two empty ones are alike."""
    part = lambda x: F.shiftright(x, 32 - parts_bits)
    parts = F.size(F.array_union(F.transform(a, part), F.transform(b, part)))
    return F.when(parts == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / parts)


def as_text(prints: Column) -> Column:
    """Eight hex digits for each part."""
    return F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edit replaces the last third of the characters by the beginning of the next text, in the
    order of falling ``doc_id``; after the last comes the first.  Returns ``doc_id``, ``n_chars``,
    ``edited`` (SHA-256 of the edited text), ``print``, ``edited_print``, ``near_edited`` and ``near_next``.

    Null texts are empty.  Rows without an id have no place in the order and are left out; an
    id that occurs more than once gives a row for each pairing with the rows of the next id.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.col("doc_id").isNotNull())
    third = F.floor(F.length("text") / 3).cast("int")
    ranked = global_rank(texts.groupBy("doc_id").agg(F.max(third).alias("third")), [F.desc("doc_id")])
    last = F.broadcast(ranked.agg(F.max("rank").alias("last")))  # one row
    wanted = ranked.crossJoin(last).select(
        F.col("doc_id").alias("for_id"), "third", (F.col("rank") % F.col("last") + 1).alias("rank")
    )
    following = cut_lineage(wanted.join(ranked.select("rank", F.col("doc_id").alias("next_id")), "rank").drop("rank"))
    # Both joins use the texts dealt out by doc_id, so they are shuffled once.
    heads = texts.join(following, F.col("doc_id") == F.col("next_id")).select(
        "for_id", "next_id", F.substring("text", F.lit(1), F.col("third")).alias("head")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("head", F.lit(1), third))
    both = texts.join(heads, F.col("doc_id") == F.col("for_id")).withColumn("edited_text", edited)
    prints = cut_lineage(
        both.select(
            "doc_id",
            "next_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited"),
            fingerprint(F.col("text")).alias("p"),
            fingerprint(F.col("edited_text")).alias("e"),
        )
    )
    after = prints.groupBy(F.col("doc_id").alias("after_id")).agg(F.min("p").alias("after"))
    return prints.join(after, F.col("next_id") == F.col("after_id")).select(
        "doc_id",
        "n_chars",
        "edited",
        as_text(F.col("p")).alias("print"),
        as_text(F.col("e")).alias("edited_print"),
        likeness(F.col("p"), F.col("e")).alias("near_edited"),
        likeness(F.col("p"), F.col("after")).alias("near_next"),
    )
