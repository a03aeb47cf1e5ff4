"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame
that is written and read again before the next one, so a stage never repeats
the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.config import checkpoint_dir, new_run_id
from tallyrisk.llm import bpe, language_id, mixing, near_duplicates, queries, repeats

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language; ``lang`` becomes the predicted one.

    If no document says its language, all with a letter stay, as ``und``.
    """
    model = language_id.fit(docs)
    known = F.col("lang_pred") != language_id.UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}")
    return language_id.identify(docs, model).where(known).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    first = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("doc_id"))
    return docs.join(first, "doc_id", "left_semi").select(COLUMNS)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 200 bytes and more that occur elsewhere; documents without any word left go."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    cleaned = repeats.remove_repeats(docs, length=200).withColumn("text", text)
    return cleaned.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares; a document comes as often as the mix takes it."""
    sized = mixing.with_words(docs)
    copies = mixing.mix(sized, mixing.source_targets(sized))
    return copies.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document; ``text`` is what its ids decode to."""
    tokenizer = queries.default_tokenizer()
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer).drop("text")
    return bpe.decode(coded, tokenizer).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("source mix", mixed),
    ("token ids", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    out = f"{checkpoint_dir(spark)}/corpus-{new_run_id()}"
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
