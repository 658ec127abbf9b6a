"""One job per operator over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (
    collocations, exact_search, html_extraction, language_model, near_documents, near_vectors, packing, piece_codec, quality_rules, ranked_search,
    repeated_passages, sharding,
)
from lotledger.llm import toxicity as toxicity_model


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, as components with the number of links of each vector."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048, a row for each piece with its place."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), packing.default_tokenizer())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 40 shards whose row counts differ by one at most, with equal texts together."""
    dealt = sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector against all others."""
    return exact_search.exact_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def _held_out(folds: int, fold: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    sample = toxicity_model.labelled_sample(docs, labels, ~_held_out(4, 2))
    return toxicity_model.toxicity_scores(docs, sample, ["doc_id"]).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids in a SentencePiece vocabulary, and whether they decode to the same text."""
    return piece_codec.encode_documents(_table(spark, tables_dir, "documents"), piece_codec.default_model())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.main_texts(_table(spark, tables_dir, "pages"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their five-word shingles, as components."""
    return near_documents.near_documents(_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that earlier ones hold."""
    return repeated_passages.without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a back-off model of nine tenths of them."""
    scored = language_model.katz_scores(_table(spark, tables_dir, "documents"), ~_held_out(10, 0))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by weighted terms."""
    return ranked_search.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most beyond chance."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it passes all quality rules."""
    return quality_rules.judged(_table(spark, tables_dir, "documents"))
