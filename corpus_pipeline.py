"""From raw documents to training tokens: filter, de-duplicate, mix and encode a corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root) and returns the documents for
the next one, with the columns of ``docs``; the last returns token ids.  ``run`` applies them
to the documents table of a dataset folder and writes every result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import byte_bpe, kneser_ney, mixing, simhash, suffix_dedup
from viewcast.llm.columns import free_names
from viewcast.session import cut_lineage, work_dir
from viewcast.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose perplexity is out of range for their language.

    Rows are judged one by one, so repeated rows share a verdict; null and empty texts stay.
    """
    added = ("keep", "bits_per_byte")
    aside = {c: name for c in docs.columns if c.lower() in added for name in free_names(docs, c)}
    judged = kneser_ney.judge_quality(docs.withColumnsRenamed(aside), read_table(spark, root, "labels"))
    kept = judged.where("keep").drop(*added)
    return kept.withColumnsRenamed({name: c for c, name in aside.items()}).select(docs.columns)


def unique_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every row, by which later stages can join.

    Rows without an id get a large one made from their text.  Of rows with equal id and text one
    stays; if an id has several texts, one keeps it and the others get a large one too.
    """
    own_id, first, rows = free_names(docs, "own_id", "first_hash", "rows")
    made = lambda *of: F.shiftrightunsigned(F.xxhash64(*of), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("doc_id", F.coalesce("doc_id", made("text")))
    texts = named.select("doc_id", F.xxhash64("text").alias("hash")).groupBy(F.col("doc_id").alias(own_id))
    repeated = texts.agg(F.min("hash").alias(first), F.count("hash").alias(rows)).where(F.col(rows) > 1)
    repeated = cut_lineage(repeated)
    if repeated.isEmpty():
        return named
    same = F.col("doc_id") == F.col(own_id)
    own = F.when(F.xxhash64("text") == F.col(first), F.col("doc_id")).otherwise(made("doc_id", "text"))
    others = named.join(repeated, same).withColumn("doc_id", own).dropDuplicates(["doc_id"]).select(docs.columns)
    return cut_lineage(named.join(repeated, same, "left_anti").unionByName(others))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, see also ``unique_ids``.

    Null and empty texts are near-duplicates of each other.
    """
    docs = unique_ids(docs)
    (copy,) = free_names(docs, "copy")
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(copy))
    return docs.join(copies, F.col("doc_id") == F.col(copy), "left_anti")


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has too; characters cut in half go as a whole.

    Needs an id of its own for every row, which ``near_duplicates`` gives; a null text becomes empty.
    """
    (cut_id,) = free_names(docs, "cut_id")
    left = suffix_dedup.remove_repeats(docs, whole_characters=True).select(
        F.col("doc_id").alias(cut_id), F.col("kept").cast("string").alias("text")
    )
    cut = docs.drop("text").join(left, F.col("doc_id") == F.col(cut_id))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat, keep or drop documents so that the sources reach their shares of the words.

    A null source is one of its own; texts without words are dropped.
    """
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with the digest of the text they decode to; repeated rows stay repeated."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; returns the token ids."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
