"""One job for each operator: read its table in a folder, apply it to all rows, return the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm import bpe, cover_tree, fingerprints, hard_negatives, html_text, language_id, mixing, \
    near_duplicates, permutation_index, repeats, resampling, sharding, token_counts
from tallyrisk.llm.batches import kept_for_reuse, text_bytes

CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded text."""
    tokenizer = tokenizer or default_tokenizer()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the sources' target word counts; words taken from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = kept_for_reuse(mixing.with_words(docs).drop("text"))
    mixed = mixing.mix(sized, mixing.source_targets(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return sharding.shard(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those longer than a context of 1,024."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(
        docs.select("*", F.octet_length(text_bytes("text")).cast("long").alias("n_bytes")),
        tokenizer or default_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth embedding, among all others."""
    vectors = table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number inner products for every fiftieth embedding, among all others."""
    vectors = table(spark, folder, "embeddings")
    return cover_tree.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them, chosen by id, is held out of training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.select("doc_id", "text", "lang").where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out, "text"), model).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share four fifths of their word pairs; the smallest id of a group is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, width=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents what is covered by 200-byte strings that occur more than once."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cleaned = repeats.remove_repeats(docs, length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def labelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, among all rows with a label.

    Every seventh row counts under the next label, as if it had been mislabelled.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words and more so that they resemble the benchmark's texts."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, table(spark, folder, "benchmark"), percent=10, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints of three-word runs differ by steps of at most two bits."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return fingerprints.simhash_groups(docs, width=3, bits=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
