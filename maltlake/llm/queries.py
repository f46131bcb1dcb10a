"""Queries that run each operator with production parameters, given a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.llm import (
    block_max,
    hnsw,
    language_model,
    licenses,
    mixing,
    sharding,
    token_counts,
    toxicity,
)
from maltlake.llm.columns import text_or_empty, word_count
from maltlake.llm.license_templates import LICENSE_NAMES
from maltlake.llm.minhash import MinHash
from maltlake.llm.near_duplicates import cluster_near_duplicates
from maltlake.llm.pieces import PieceCodec
from maltlake.sources.tables import read_table
from maltlake.storage.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
NUM_SHARDS = 64
N_BEST = 4

# Toxicity labels are binary. These are the distinct cue counts at which a toxic text is graded moderate and severe.
SEVERITY_CUE_THRESHOLDS = (8, 16)


def get_piece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path to the SentencePiece model."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL


def build_severity_model(spark: SparkSession, tables: str) -> toxicity.SeverityModel:
    """Train the toxicity model on the labelled documents, with the grades clean, mild, moderate and severe."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    return toxicity.train_severity_model(
        docs, labels, "toxic", escalate_at=SEVERITY_CUE_THRESHOLDS
    )


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, tables, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(
        sizes_df, "size", mixing.cyclic_weights(SOURCE_WEIGHTS), MAX_EPOCHS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copy_counts(sizes_df, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.85 on three-word shingles, and flag one per cluster to keep."""
    return cluster_near_duplicates(
        read_table(spark, tables, "documents"), MinHash(shingle_words=3, threshold=0.85)
    )


def score_fluency(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram baseline, both trained on a 90% split."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    scores_df = language_model.score_texts(docs, model).withColumn("held_out", held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every embedding whose id is a multiple of 100."""
    vectors = read_table(spark, tables, "embeddings")
    return hnsw.search_nearest_neighbours(
        hnsw.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = token_counts.with_token_counts(
        read_table(spark, tables, "documents"), get_piece_model_path()
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def grade_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's expected severity, and flag those that are more likely toxic than not."""
    graded_df = toxicity.with_severity(
        read_table(spark, tables, "documents"), build_severity_model(spark, tables)
    )
    return graded_df.select("doc_id", "toxic", "severity", "grade", "p_toxic")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Label every document with its licences. The base columns cover only explicit mentions of a licence name."""
    matches = F.col("licenses")
    name_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in LICENSE_NAMES]
        ),
    )
    return licenses.scan_licenses(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        licenses.format_labels(name_matches).alias("base_labels"),
        licenses.format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Compute every document's four best segmentations, and check that the best decodes to the original text."""
    codec = PieceCodec(get_piece_model_path())
    encoded_df = codec.with_pieces(read_table(spark, tables, "documents"), N_BEST)
    round_trip = (codec.decode("ids") == text_or_empty("text")).alias("round_trip")
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", "score", "alternatives", round_trip
    )


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five quantized inner products for every embedding whose id is a multiple of 50."""
    vectors = read_table(spark, tables, "embeddings").withColumn(
        "embedding", block_max.quantize("embedding", 256)
    )
    return block_max.search_top_inner_products(
        block_max.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents to 64 shards, and return each document's shard assignment."""
    lookup_table = sharding.build_lookup_table(sharding.make_shard_names(NUM_SHARDS))
    sharded_df = sharding.write_shards(
        read_table(spark, tables, "documents"), lookup_table, new_scratch_path(spark)
    )
    return sharded_df.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
    )
