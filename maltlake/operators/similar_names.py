"""Find near-duplicate brewery names within a city without comparing all pairs.

The search is exact. It uses the prefix and position filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008): with each name's trigrams sorted by ascending frequency, two similar names must
share a trigram in their prefixes. Common trigrams, such as those of "brewing", are thus never used as join keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null, all_of, with_columns_evaluated_once
from maltlake.functions.trigrams import jaccard, trigrams
from maltlake.model import LOCATION_FIELDS
from maltlake.operators.joins import TILE_ROWS, null_safe_join, tiled_join
from maltlake.session import repartition_for_parallelism
from maltlake.storage.scratch import materialize

# Each name's trigrams are also hashed into a 256-bit bitmap. Every differing bit implies an unshared trigram.
_DIGEST = ("bits_0", "bits_1", "bits_2", "bits_3")


def find_similar_names(
    df: DataFrame,
    blocking_keys: Sequence[str] = LOCATION_FIELDS,
    threshold: Fraction = Fraction(4, 5),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all pairs of distinct names with equal ``blocking_keys`` and trigram Jaccard similarity >= ``threshold``."""
    distinct_names = (
        df.select(*blocking_keys, "name")
        .filter(all_not_null([*blocking_keys, "name"]))
        .distinct()
    )
    names = materialize(
        distinct_names.withColumn("name_id", F.monotonically_increasing_id())
    )
    candidates = _generate_candidate_pairs(
        materialize(_select_prefix_trigrams(names, blocking_keys, threshold)),
        threshold,
        tile_rows,
    )

    def alias_names(alias: str) -> DataFrame:
        return names.select(
            F.col("name_id").alias(f"{alias}_id"),
            F.struct(*blocking_keys, "name").alias(alias),
        )

    pairs = candidates.join(alias_names("longer"), "longer_id").join(
        alias_names("shorter"), "shorter_id"
    )
    same_block_pairs = pairs.filter(
        all_of(
            F.col("longer")[column] == F.col("shorter")[column]
            for column in blocking_keys
        )
    )
    with_trigrams = with_columns_evaluated_once(
        repartition_for_parallelism(same_block_pairs, "longer_id", "shorter_id"),
        ours=trigrams("longer.name"),
        theirs=trigrams("shorter.name"),
    )
    scored_pairs = with_columns_evaluated_once(
        with_trigrams, similarity=jaccard(F.col("ours"), F.col("theirs"))
    )
    return scored_pairs.filter(F.col("similarity") >= float(threshold)).select(
        *(F.col("longer")[column].alias(column) for column in blocking_keys),
        F.least("longer.name", "shorter.name").alias("name_a"),
        F.greatest("longer.name", "shorter.name").alias("name_b"),
        "similarity",
    )


def _select_prefix_trigrams(
    names: DataFrame, blocking_keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return one row per name and prefix trigram: one that could be the rarest it shares with a similar name.

    ``remaining`` counts that trigram and those after it in ascending frequency order.
    """
    blocked_names = repartition_for_parallelism(
        names.select("name_id", "name", F.xxhash64(*blocking_keys).alias("block")),
        "name_id",
    )
    name_trigrams = blocked_names.select(
        "name_id", "block", F.explode(trigrams("name")).alias("trigram")
    )
    with_frequency = null_safe_join(
        name_trigrams, name_trigrams.groupBy("trigram").count(), ["trigram"], "left"
    )
    frequency_window = Window.partitionBy("name_id").orderBy("count", "trigram")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_position = F.pmod(F.hash("trigram"), F.lit(64 * len(_DIGEST)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position % 64)
    bitmap_words = {
        name: F.when(F.shiftright(bit_position, 6) == index, bit_mask).otherwise(0)
        for index, name in enumerate(_DIGEST)
    }
    ranked = with_frequency.select(
        "name_id",
        F.xxhash64("block", "trigram").alias("bucket"),
        F.count("*").over(full_window).alias("size"),
        *(
            F.bit_or(word).over(full_window).alias(name)
            for name, word in bitmap_words.items()
        ),
        F.row_number().over(frequency_window).alias("rank"),
    )
    with_remaining = ranked.withColumn(
        "remaining", F.col("size") - F.col("rank") + 1
    ).drop("rank")
    return with_remaining.filter(
        _meets_min_ratio(F.col("remaining"), threshold, F.col("size"))
    )


def _generate_candidate_pairs(
    prefix_trigrams: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return the name pairs that share a prefix trigram and pass the inexpensive bitmap and position filters."""
    min_overlap_ratio = threshold / (1 + threshold)

    def alias_columns(df: DataFrame, alias: str) -> DataFrame:
        renames = {
            column: f"{alias}_{column}" for column in ("size", "remaining", *_DIGEST)
        }
        return df.withColumnsRenamed(renames | {"name_id": f"{alias}_id"})

    shorter_prefixes = prefix_trigrams.filter(
        _meets_min_ratio(F.col("remaining"), 2 * min_overlap_ratio, F.col("size"))
    )
    total_size = F.col("longer_size") + F.col("shorter_size")
    hamming_distance = sum(
        F.bit_count(F.col(f"longer_{word}").bitwiseXOR(F.col(f"shorter_{word}")))
        for word in _DIGEST
    )
    is_longer = (F.col("longer_size") > F.col("shorter_size")) | (
        (F.col("longer_size") == F.col("shorter_size"))
        & (F.col("longer_id") > F.col("shorter_id"))
    )
    is_candidate = (
        _meets_min_ratio(
            total_size - hamming_distance, 2 * min_overlap_ratio, total_size
        )
        & _meets_min_ratio(
            F.least("longer_remaining", "shorter_remaining"),
            min_overlap_ratio,
            total_size,
        )
        & is_longer
    )
    matches = tiled_join(
        alias_columns(prefix_trigrams, "longer"),
        alias_columns(shorter_prefixes, "shorter"),
        "bucket",
        is_candidate,
        tile_rows,
    )
    return matches.select("longer_id", "shorter_id").distinct()


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check that ``count`` is at least ``min_ratio`` of ``total``, using exact integer arithmetic."""
    return count * min_ratio.denominator >= total * min_ratio.numerator
