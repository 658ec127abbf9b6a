"""From raw documents to training sequences: filter, deduplicate, cut repeated passages and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import near_documents, packing, repeated_passages, toxicity
from lotledger.llm.storage import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
REJECTED = 0.3
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 4_000


def in_smaller_batches(spark: SparkSession) -> None:
    """Hand Python BATCH_ROWS texts at a time where the session keeps Spark's default of 10,000: both sides hold a batch whole."""
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of REJECTED or more, as the labelled ones teach it."""
    in_smaller_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    sample = toxicity.labelled_sample(docs, labels, F.lit(True))
    return toxicity.toxicity_scores(docs, sample, COLUMNS).where(F.col("score") < REJECTED).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word shingles."""
    kept = near_documents.near_documents(docs, percent=80).where("kept or component_id is null").select(F.col("doc_id").alias("own")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("own")), "left_semi").select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; n_chars follows, and characters cut in half go as well."""
    cut = repeated_passages.without_repeats(docs, ("lang", "source"))
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return cut.select("doc_id", text.alias("text"), "rest.lang", "rest.source").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the documents in `sf_dir`, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
