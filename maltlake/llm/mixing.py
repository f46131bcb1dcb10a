"""Mix data sources to target weights using capped water-filling.

``plan_mix`` computes the number of epochs per source; ``with_copy_counts`` and ``resample_documents`` apply the plan.
The plan is a DataFrame with one row per source, so it scales to any number of sources. Document text is not shuffled
if the plan fits within Spark's broadcast threshold. Otherwise, adaptive query execution splits the largest source to
handle skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.columns import as_column
from maltlake.llm.columns import make_unique_column_name
from maltlake.operators.joins import null_safe_join
from maltlake.operators.ranking import with_row_number
from maltlake.session import create_small_dataframe
from maltlake.storage.scratch import materialize, temporary_tables

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 62


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("unnamed", F.col("source").isNull())
        weight_index = (F.col("number") % len(weights)).cast("int")
        weight = F.lit([float(value) for value in weights])[weight_index]
        return with_row_number(
            flagged_df, [], ["unnamed", "source"], "number"
        ).withColumn("weight", weight)

    return add_weights


def plan_mix(
    docs: DataFrame,
    size: Column | str,
    weighting: Weighting,
    max_epochs: float = 3,
    budget_ratio: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for ``docs`` (``doc_id``, ``source``) targeting ``budget_ratio`` times their total ``size``.

    Returns one row per source with ``source_size``, ``target``, ``whole_epochs`` and ``cutoff``. Documents whose
    seeded hash is below the cutoff get one extra copy. The cutoff is based on cumulative document size, so each
    source is within half a document of its target, avoiding the variance of independent sampling.

    A null source is treated as its own source. Null sizes and null or negative weights count as 0. Rows with the
    same id (including null) all count towards their source's size and share a sampling hash. If the budget exceeds
    the combined caps, every source with a positive weight gets ``max_epochs`` epochs. Empty input yields an empty plan.
    """
    if max_epochs <= 0 or budget_ratio < 0:
        raise ValueError("max_epochs must be positive and budget_share not negative")
    size = F.coalesce(as_column(size).cast("long"), F.lit(0))
    with temporary_tables(docs.sparkSession) as store:
        hashed_docs = store(
            docs.select(
                "source", size.alias("size"), _sample_hash(F.lit(seed)).alias("draw")
            )
        )
        source_sizes = store(
            hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
        sources = store(weighting(source_sizes).select("source", "source_size", weight))
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = _water_fill(sources, max_epochs, budget_ratio).withColumn(
            "whole_epochs", epochs
        )
        plan = null_safe_join(
            targets, _compute_sampling_cutoffs(hashed_docs, targets), ["source"], "left"
        ).fillna({"cutoff": 0})
        return materialize(plan.withColumn("seed", F.lit(seed)))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of ``copies`` and its source's ``source_size`` and ``target``.

    Existing columns with these names are overwritten. Sources missing from the plan get zero copies.
    """
    joined_df, plan_col = _join_plan(docs, plan)
    plan_fields = {name: F.col(plan_col)[name] for name in ("source_size", "target")}
    return joined_df.withColumns(
        {**plan_fields, "copies": _copy_count(F.col(plan_col))}
    ).drop(plan_col)


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated zero or more times according to ``plan``."""
    joined_df, plan_col = _join_plan(docs, plan)
    resampled_df = joined_df.withColumn(
        plan_col,
        F.explode(F.array_repeat(F.lit(0), _copy_count(F.col(plan_col)).cast("int"))),
    )
    return resampled_df.drop(plan_col)


def _water_fill(
    sources: DataFrame, max_epochs: float, budget_ratio: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget_ratio)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, cap)
            )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash cutoff at which each source's cumulative size covers its fractional epoch.

    Hashes are uniform, so their leading bits split n documents into about sqrt(n) buckets of sqrt(n) documents.
    Finding the bucket first and then the document within it avoids sorting an entire source.
    """
    shift = _SAMPLE_HASH_BITS - hashed_docs.count().bit_length() // 2
    bucketed_docs = hashed_docs.withColumn("bucket", F.shiftright("draw", shift))
    remainders = targets.select(
        "source",
        (F.col("target") - F.col("whole_epochs") * F.col("source_size")).alias(
            "wanted"
        ),
    )
    bucket_sizes = bucketed_docs.groupBy("source", "bucket").agg(
        F.sum("size").alias("size")
    )
    cutoff_buckets = _find_cutoff_step(
        null_safe_join(bucket_sizes, remainders, ["source"]), "bucket"
    ).drop("size")
    candidates = null_safe_join(bucketed_docs, cutoff_buckets, ["source", "bucket"])
    cutoff_rows = _find_cutoff_step(
        candidates.groupBy("source", "draw", "wanted").agg(F.sum("size").alias("size")),
        "draw",
    )
    should_round_up = 2 * F.col("wanted") >= F.col("size")
    return cutoff_rows.select(
        "source", (F.col("draw") + should_round_up.cast("long")).alias("cutoff")
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row at which each source's cumulative ``size`` first reaches ``wanted``.

    In the result, ``wanted`` is reduced by the total size of the preceding rows.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    remainders = df.withColumn("wanted", F.col("wanted") - preceding_size)
    return remainders.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))


def _join_plan(docs: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    plan_col = make_unique_column_name(docs, "plan")
    plan_entries = plan.select(F.struct("*").alias(plan_col))
    return (
        docs.join(
            plan_entries, F.col("source").eqNullSafe(F.col(plan_col)["source"]), "left"
        ),
        plan_col,
    )


def _copy_count(plan_entry: Column) -> Column:
    return F.coalesce(
        plan_entry["whole_epochs"]
        + (_sample_hash(plan_entry["seed"]) < plan_entry["cutoff"]).cast("long"),
        F.lit(0),
    )


def _sample_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )
