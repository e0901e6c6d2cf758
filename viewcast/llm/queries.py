"""The operators applied to whole tables of a dataset folder, one function for each job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.llm import (
    byte_bpe,
    chat_format,
    kneser_ney,
    language_id,
    lm_scoring,
    metric_search,
    mixing,
    order_minhash,
    simhash,
    suffix_dedup,
    token_alignment,
    url_filters,
)
from viewcast.sources.tables import read_table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a recurrent model and under word frequencies.

    Documents whose id has CRC-32 remainder 1 (of 5) are held out from all learning.
    """
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return lm_scoring.score_documents(read_table(spark, root, "documents"), held_out)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled url, by rule or by the path templates of its host."""
    return url_filters.judge_urls(read_table(spark, root, "pages"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far the fingerprint of each document is from its edited copy's and the next document's."""
    return order_minhash.edit_sensitivity(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_chars",
        F.col("edited").alias("edited_sha256"),
        F.col("print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each participant, who then is the assistant."""
    return chat_format.rotate_perspectives(read_table(spark, root, "conversations"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    return suffix_dedup.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the decoded ids."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it passes."""
    judged = kneser_ney.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "lang", "bits_per_byte", "keep")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most 3 bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = metric_search.quantize(read_table(spark, root, "embeddings"))
    found = metric_search.top_k_inner_product(vectors.where(F.col("id") % 50 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model correspond in each document."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), token_alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, from samples of the documents that are not held out.

    Documents whose id has CRC-32 remainder 1 (of 3) are held out from the samples.
    """
    docs = read_table(spark, root, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_id.identify(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
