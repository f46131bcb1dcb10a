"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Stage output is
materialized as Parquet, so losing an executor only recomputes part of the current stage.

Every stage processes the full text, treats null text as empty and a null source as its own source, and returns empty
output for empty input. Rows with a null id are processed normally but are never matched as near duplicates. Extra
columns pass through unchanged, except that the last stage overwrites any that share a name with its output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.llm import mixing, queries
from maltlake.llm.arrays import BATCH_BYTES
from maltlake.llm.columns import word_count
from maltlake.llm.minhash import MinHash
from maltlake.llm.near_duplicates import drop_near_duplicates
from maltlake.llm.pieces import PieceCodec
from maltlake.llm.toxicity import drop_toxic
from maltlake.sources.tables import read_table
from maltlake.storage.scratch import materialize, temporary_tables

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled data scores as more likely toxic than not."""
    _set_default_arrow_batch_size(spark)
    return drop_toxic(docs, queries.build_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and one copy of repeated rows. Texts with no words are all kept."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source has its target share of words. Upsampled copies keep their ``doc_id``."""
    weighting = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.resample_documents(
        docs, mixing.plan_mix(docs, word_count("text"), weighting, queries.MAX_EPOCHS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its n-best segmentations; null or empty text produces no pieces."""
    _set_default_arrow_batch_size(spark)
    return (
        PieceCodec(queries.get_piece_model_path())
        .with_pieces(docs, queries.N_BEST)
        .drop("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the operators' batch size, unless the user has configured a limit.

    Each task holds several copies of a batch off-heap. The setting does not affect results, and it is not restored
    because a stage's DataFrame is evaluated lazily, after the stage has returned.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
