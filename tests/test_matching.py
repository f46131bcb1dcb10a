"""Compare the optimized matching operators with brute-force, all-pairs reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from maltlake.functions.folding import fold
from maltlake.operators.graphs import connected_components, resolve_pointer_chains
from maltlake.operators.locations import find_nearby_id_pairs
from maltlake.operators.similar_names import find_similar_names
from maltlake.operators.spellings import cluster_spellings, suggest_mappings
from maltlake.sources.tables import read_table
from tests.support import (
    DAY_1,
    DAY_2,
    SILVER_FACT_SCHEMA,
    to_multiset,
    entry,
    make_fact_row,
    records,
    table,
)


def jaccard(left, right):
    left_trigrams, right_trigrams = (
        {name[i : i + 3] for i in range(len(name) - 2)}
        for name in (left.lower(), right.lower())
    )
    return (
        len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)
        if left_trigrams
        else 0
    )


def great_circle_distance_metres(left, right):
    def to_unit_vector(row):
        latitude = math.radians(row["latitude"])
        longitude = math.radians(row["longitude"])
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(left), to_unit_vector(right)) / 2)
    )


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }


@pytest.mark.parametrize("tile_rows", [3, 2000])
def test_similar_names_match_brute_force(spark, tile_rows):
    rng = random.Random(6)
    names = {
        "".join(rng.choices("aAb🍺", [5, 1, 5, 1], k=rng.randrange(14)))
        for _ in range(250)
    }
    names |= {
        "Old Mill Brewing Company" + suffix
        for suffix in ("", ".", " 2", " Ltd", " and Taproom")
    }
    rows = [make_fact_row(name) for name in names]
    rows += [
        make_fact_row("Old Mill Brewing Company!", city=city) for city in ("x", None)
    ]
    expected = {
        pair: jaccard(*pair)
        for pair in combinations(sorted(names), 2)
        if jaccard(*pair) >= 0.8
    }
    actual = find_similar_names(
        table(spark, SILVER_FACT_SCHEMA, rows * 2), tile_rows=tile_rows
    ).collect()
    assert len(actual) == len(expected) > 50
    assert {
        (row["name_a"], row["name_b"]): row["similarity"] for row in actual
    } == expected


@pytest.mark.parametrize("tile_rows", [3, 2000])
def test_nearby_id_pairs_match_brute_force_including_pole_and_antimeridian(
    spark, tile_rows
):
    rng, rows = random.Random(7), []
    for _ in range(80):
        lat_offset = rng.uniform(0, 0.002)
        lon_offset = rng.uniform(-0.001, 0.001)
        points = (
            (48 + lat_offset, 11 + lon_offset),
            (-lat_offset, (lon_offset + 360) % 360 - 180),
            (90 - lat_offset, lon_offset * 1e5),
        )
        for latitude, longitude in points:
            key_fields = {
                "batch": rng.choice([DAY_1, DAY_2]),
                "id": str(rng.randrange(120)),
            }
            rows.append(
                make_fact_row("A", latitude=latitude, longitude=longitude, **key_fields)
            )
    expected = {}
    for left, right in product(rows, rows):
        if (
            left["batch"] == right["batch"]
            and left["id"] < right["id"]
            and great_circle_distance_metres(left, right) <= 50
        ):
            key = (left["batch"], left["id"], right["id"])
            expected[key] = min(
                expected.get(key, 50), great_circle_distance_metres(left, right)
            )
    invalid_coordinates = (0.0, math.nan, 200.0)
    invalid_rows = [
        make_fact_row("A", id=key, latitude=value, longitude=value)
        for key in "xy"
        for value in invalid_coordinates
    ]
    actual = find_nearby_id_pairs(
        table(spark, SILVER_FACT_SCHEMA, rows + invalid_rows), tile_rows=tile_rows
    ).collect()
    assert len(actual) == len(expected) > 100
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-6)


def test_suggest_mappings_returns_closest_known_spelling(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ]
    known_spellings = sorted(random.Random(8).sample(words, 20))
    mapping_df = table(
        spark,
        "city string, city_norm string",
        [(word, word) for word in [*known_spellings, "!"]],
    )
    expected = {("?", None, None): 1}
    for word in words:
        candidates = [
            (int(spelling != word), spelling)
            for spelling in known_spellings
            if spelling in generate_single_edits(word, "abc")
        ]
        distance, match = min(candidates, default=(None, None))
        expected[word.upper(), match, distance] = 1
    records_df = records(
        spark,
        [
            entry("A", city=city)
            for city in [*map(str.upper, words), *known_spellings, "?", None]
        ],
    )
    assert (
        to_multiset(
            suggest_mappings(records_df, mapping_df), "city", "matched_city", "distance"
        )
        == expected
    )


def test_suggest_mappings_matches_single_edit_in_long_string(spark):
    known_spelling = "".join(random.Random(14).choices("abcdef", k=30_000))
    mapping_df = table(
        spark, "city string, city_norm string", [(known_spelling, "long")]
    )
    records_df = records(
        spark,
        [
            entry("A", city=known_spelling[:20_000] + typo + known_spelling[20_000:])
            for typo in ("x", "xx")
        ],
    )
    assert to_multiset(
        suggest_mappings(records_df, mapping_df), "city_norm", "distance"
    ) == {("long", 1): 1, (None, None): 1}


def test_connected_components_of_chain_cycle_and_star_graphs(spark):
    nodes = random.Random(9).sample(range(-500, 500), 600)
    chain = nodes[:300]
    cycle = nodes[300:400]
    star = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], node) for node in star),
    ]
    expected = {
        (node, min(component)): 1
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    }
    assert (
        to_multiset(connected_components(table(spark, "a long, b long", edges * 2)))
        == expected
    )


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(30_000).select("id", (F.col("id") + 1).alias("next"))
    )
    assert to_multiset(components_df, "root") == {(0,): 30_000}


def test_resolve_pointer_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(10)
    pointers = {node: rng.randrange(205) for node in range(200)} | {
        node: node + 1 for node in range(300, 400)
    }
    pointers |= {500: 501, 501: 502, 502: 501, 600: 601, 601: 601}
    expected = {}
    for start in pointers:
        node, hops = start, 0
        while pointers.get(node, node) != node and hops <= len(pointers):
            node, hops = pointers[node], hops + 1
        expected[
            (start, None, None) if hops > len(pointers) else (start, node, hops)
        ] = 1
    edges_df = table(spark, "node long, target long", pointers.items())
    assert (
        to_multiset(resolve_pointer_chains(edges_df, [], "node", "target")) == expected
    )


def test_spellings_are_clustered_across_typos_and_scripts(spark):
    city_counts = {
        "Belgorod": 9,
        " BELGOROD": 1,
        "Белгород": 2,
        "Belgrood": 1,
        "Zelenodol": 3,
        "Zelenodal": 3,
        "Москва": 1,
    }
    city_counts |= {"District 12": 9, "District 13": 1, "": 1, None: 1}
    rows = [
        entry("A", city=city)
        for city, count in city_counts.items()
        for _ in range(count)
    ]
    rows += [entry("A", city="Belgorad", state="Elsewhere")]
    rows += [
        entry("A", city=city, state="Namesake") for city in ("Belgorod", "Belgorodd")
    ]
    clusters_df = cluster_spellings(records(spark, rows))
    assert {row["city"]: row["place"] for row in clusters_df.collect()} == {
        **dict.fromkeys(
            ["Belgorod", " BELGOROD", "Белгород", "Belgrood", "Belgorodd"], "belgorod"
        ),
        **{
            city: city.lower().replace(" ", "_")
            for city in ["Belgorad", "Zelenodol", "Zelenodal", ""]
        },
        **{
            "District 12": "district_12",
            "District 13": "district_13",
            "Москва": "moskva",
        },
    }


def test_clustering_matches_curated_mappings_better_than_folding(spark, data_dir):
    """Compare pairwise F1 scores against the curated city codes, which are not an input to the clustering."""
    tables_dir = data_dir / "sf0.1"
    clusters_df = cluster_spellings(read_table(spark, tables_dir, "brewery_records"))
    labeled_df = clusters_df.join(
        read_table(spark, tables_dir, "dim_city"), "city"
    ).filter(F.col("city_norm") != "")
    rows = labeled_df.withColumn("folded", fold("city")).collect()

    def count_pairs(*columns):
        group_sizes = Counter(tuple(row[name] for name in columns) for row in rows)
        return sum(math.comb(size, 2) for size in group_sizes.values())

    def compute_pairwise_f1(column):
        return (
            2
            * count_pairs(column, "city_norm")
            / (count_pairs(column) + count_pairs("city_norm"))
        )

    assert compute_pairwise_f1("place") > max(0.9, compute_pairwise_f1("folded"))
