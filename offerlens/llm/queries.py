"""Preconfigured queries over a data directory with ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import quality
from offerlens.llm.decontamination import find_contaminated
from offerlens.llm.language_model import KneserNey
from offerlens.llm.line_dedup import remove_similar_lines
from offerlens.llm.near_dedup import MinHashConfig, find_near_duplicates
from offerlens.llm.pieces import encode_pieces, tokenizer_file
from offerlens.llm.substring_dedup import remove_repeated_units
from offerlens.llm.token_files import read_token_files, write_token_files
from offerlens.sources import filesystem
from offerlens.sources.scratch import make_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85."""
    return find_near_duplicates(_texts(spark, data_dir), MinHashConfig(threshold=0.85))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from each document."""
    return remove_similar_lines(_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, and report the removed offsets for each document."""
    return remove_repeated_units(_texts(spark, data_dir))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout and a round-trip check."""
    encoded = encode_pieces(_texts(spark, data_dir), tokenizer_file(PIECE_MODEL))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and the learned rule rejecting it, if any."""
    docs = _texts(spark, data_dir)
    rules = quality.learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Simple-8b token files and read back each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, data_dir), output_dir, tokenizer_file(BYTE_TOKENIZER), END_ID
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, "ids_crc32"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarise the matched items."""
    results = find_contaminated(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 6/7 of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _texts(spark, data_dir).withColumn("held_out", held_out)
    model = KneserNey.fit(
        docs.where(~F.col("held_out")), make_scratch_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
