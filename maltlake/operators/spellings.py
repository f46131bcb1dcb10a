"""Fuzzy matching of city spellings that differ by formatting, script or a single typo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from maltlake.functions.folding import fold
from maltlake.functions.romanization import romanize
from maltlake.operators.graphs import resolve_pointer_chains
from maltlake.operators.joins import null_safe_join
from maltlake.session import get_parallelism
from maltlake.storage.scratch import checkpoint


def with_typo_keys(df: DataFrame, text_col: str, swaps: bool = False) -> DataFrame:
    """Explode distinct rows, replacing ``text_col`` with ``typo_key``. Strings within edit distance 1 share a key.

    A key represents the string with a wildcard replacing one character or inserted between two: ``bar`` matches
    ``bor`` on ``b*r`` and ``bear`` on ``b*ar``. With ``swaps``, an adjacent transposition also counts as one edit.

    The prefix and suffix around the wildcard are each hashed with a running XOR over the characters and their
    offsets from that end of the string, so the cost is linear rather than quadratic in string length.
    """
    passthrough_cols = [column for column in df.columns if column != text_col]
    with_row_hash = df.withColumns(
        {"_row": F.xxhash64(*df.columns), "_length": F.length(text_col)}
    )
    characters = F.posexplode(F.array_append(F.split(text_col, ""), None)).alias(
        "_slot", "_character"
    )
    exploded = with_row_hash.repartition(
        get_parallelism(df.sparkSession), "_row"
    ).select(*passthrough_cols, "_row", "_length", characters)

    char_window = Window.partitionBy("_row").orderBy("_slot")
    preceding_window = char_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_char = F.col("_character")
    next_char = F.lead("_character").over(char_window)
    offset_from_end = F.expr("_length - _slot")

    def xor_hashes(window: WindowSpec, offset: Column) -> Column:
        return F.coalesce(
            F.bit_xor(F.xxhash64(current_char, offset)).over(window), F.lit(0)
        )

    prefix_hash = xor_hashes(preceding_window, F.col("_slot"))
    inclusive_suffix_hash = xor_hashes(full_window, offset_from_end).bitwiseXOR(
        xor_hashes(preceding_window, offset_from_end)
    )
    suffix_hash = inclusive_suffix_hash.bitwiseXOR(
        F.xxhash64(current_char, offset_from_end)
    )
    keys = [
        F.xxhash64(prefix_hash, inclusive_suffix_hash),
        F.when(offset_from_end >= 1, F.xxhash64(prefix_hash, suffix_hash)),
    ]
    if swaps:
        swap_suffix_hash = suffix_hash.bitwiseXOR(
            F.xxhash64(next_char, offset_from_end - 1)
        )
        sorted_pair = F.sort_array(F.array(current_char, next_char))
        keys.append(
            F.when(
                offset_from_end >= 2,
                F.xxhash64(prefix_hash, sorted_pair, swap_suffix_hash),
            )
        )
    keyed = exploded.select(*passthrough_cols, F.array(*keys).alias("_keys")).select(
        *passthrough_cols, F.explode("_keys").alias("typo_key")
    )
    return keyed.filter(F.col("typo_key").isNotNull())


def suggest_mappings(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """For each unmapped city, suggest the closest mapped city within edit distance 1 after normalization, if any.

    Distinct normalized forms are joined on their typo keys. Forms sharing a key differ in a single character, so
    the number of forms per key is bounded by the 37 characters of the normalized alphabet, plus one.
    """
    city_counts = (
        records.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("records"))
    )
    unmapped_counts = city_counts.join(mapping, "city", "left").filter(
        F.col("city_norm").isNull()
    )
    unmapped = checkpoint(
        unmapped_counts.select("city", "records", fold("city").alias("sought"))
    )
    entry = F.struct(F.col("city").alias("matched_city"), "city_norm")
    mapped_forms = checkpoint(
        mapping.groupBy(fold("city").alias("known")).agg(F.min(entry).alias("entry"))
    )
    unmapped_forms = unmapped.select("sought").distinct()

    def build_join_keys(forms: DataFrame, form_col: str) -> DataFrame:
        return with_typo_keys(
            forms.filter(F.col(form_col) != "").select(
                form_col, F.xxhash64(form_col).alias(f"{form_col}_id")
            ),
            form_col,
        )

    # Force a sort-merge join to prevent a broadcast: Spark's size estimates ignore that each string has many keys.
    candidate_ids = (
        build_join_keys(unmapped_forms, "sought")
        .join(build_join_keys(mapped_forms, "known").hint("merge"), "typo_key")
        .drop("typo_key")
        .distinct()
    )
    candidates = candidate_ids.join(
        unmapped_forms, F.col("sought_id") == F.xxhash64("sought")
    ).join(mapped_forms, F.col("known_id") == F.xxhash64("known"))
    matches = candidates.withColumn(
        "distance", F.levenshtein("sought", "known", 1)
    ).filter("distance >= 0")
    best_matches = matches.groupBy("sought").agg(
        F.min(F.struct("distance", "entry")).alias("best")
    )
    return null_safe_join(unmapped, best_matches, ["sought"], "left").select(
        "city", "records", "best.entry.*", "best.distance"
    )


def cluster_spellings(
    records: DataFrame, min_letters: int = 6, min_frequency_ratio: int = 2
) -> DataFrame:
    """Cluster city spellings by ``place`` and map each to that place's most frequent spelling.

    Spellings with the same romanized form belong to one place. A form is also treated as a typo of another if they
    are one edit apart in Latin or their original script, both have at least ``min_letters`` letters, and the
    other occurs in this form's most frequent state and has at least ``min_frequency_ratio`` times as many records.
    Each form links only to its most frequent such match, so a typo close to two towns cannot merge them.
    ``relation`` indicates whether a spelling is the ``canonical`` one, a ``variant`` of it or a ``typo``.
    """
    location_counts = (
        records.filter(F.col("city").isNotNull())
        .groupBy("country", "state", "city")
        .count()
    )
    region = F.concat_ws("/", romanize("country"), romanize("state"))
    romanized = checkpoint(
        location_counts.select(
            "city", romanize("city").alias("form"), region.alias("region"), "count"
        )
    )
    spelling_counts = romanized.groupBy("form", "city").agg(
        F.sum("count").alias("records")
    )
    forms = checkpoint(
        spelling_counts.groupBy("form").agg(
            _most_frequent_value("city"), F.sum("records").alias("records")
        )
    )
    region_counts = romanized.groupBy("form", "region").agg(
        F.sum("count").alias("records")
    )
    places = resolve_pointer_chains(
        _find_typo_links(forms, region_counts, min_letters, min_frequency_ratio),
        [],
        "form",
        "place",
    )

    corrected = null_safe_join(spelling_counts, places, ["form"], "left").withColumn(
        "place", F.coalesce("place", "form")
    )
    canonical = forms.select(
        F.col("form").alias("place"), F.col("city").alias("canonical_city")
    )
    relation = (
        F.when(F.col("city") == F.col("canonical_city"), "canonical")
        .when(F.col("form") == F.col("place"), "variant")
        .otherwise("typo")
    )
    clustered = null_safe_join(corrected, canonical, ["place"])
    return clustered.select(
        "city", "records", "place", "canonical_city", relation.alias("relation")
    )


def _find_typo_links(
    forms: DataFrame,
    region_counts: DataFrame,
    min_letters: int,
    min_frequency_ratio: int,
) -> DataFrame:
    """Return each ``form`` that is a likely typo, with its correction as ``place``."""
    primary_regions = region_counts.groupBy("form").agg(
        _most_frequent_value("region").alias("home")
    )
    regional_forms = null_safe_join(
        region_counts.drop("records"), forms.join(primary_regions, "form"), ["form"]
    )
    letters = F.array_distinct(
        F.array(
            *(
                F.regexp_replace(F.lower(name), r"\P{L}+", "")
                for name in ("form", "city")
            )
        )
    )
    script_variants = regional_forms.select(
        F.xxhash64("form").alias("form_id"),
        "records",
        (F.col("region") == F.col("home")).alias("at_home"),
        # Forms that differ in a number, such as numbered districts, are different places.
        F.xxhash64("region", F.regexp_replace("form", r"\D+", "")).alias("scope"),
        F.explode(letters).alias("letters"),
    )
    keyed = with_typo_keys(
        script_variants.filter(F.length("letters") >= min_letters),
        "letters",
        swaps=True,
    )
    # Strings sharing a key differ in one letter, so the alphabet size bounds each window partition.
    most_frequent_form = F.max(F.struct("records", "form_id")).over(
        Window.partitionBy("typo_key", "scope")
    )
    candidates = keyed.withColumn("strongest", most_frequent_form)
    typos = candidates.filter(
        F.col("at_home")
        & (F.col("strongest.records") >= min_frequency_ratio * F.col("records"))
    )
    links = typos.groupBy("form_id").agg(
        F.max("strongest")["form_id"].alias("place_id")
    )
    for name in ("form", "place"):
        links = links.join(
            forms.select(F.xxhash64("form"), "form").toDF(f"{name}_id", name),
            f"{name}_id",
        )
    return links.select("form", "place")


def _most_frequent_value(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("records"), column)).alias(column)
