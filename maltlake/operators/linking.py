"""Entity resolution that assigns one key per brewery across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null
from maltlake.functions.folding import fold
from maltlake.model import DIMENSIONS, IDENTITY_FIELDS
from maltlake.operators.graphs import connected_components
from maltlake.operators.joins import salted_join
from maltlake.storage.scratch import materialize


def assign_brewery_keys(records: DataFrame) -> DataFrame:
    """Cluster linked records and label each with its cluster's smallest ``record_id`` and size.

    Records are linked by a matching non-empty id, which handles renames and moves, or by a matching natural key,
    which handles id changes; links are transitive. Records that repeat unchanged from week to week are first
    collapsed into one node, so the connected components step only processes distinct versions.
    """
    match_fields = ("id", *IDENTITY_FIELDS)
    has_id = F.col("id") != ""
    has_identity = all_not_null(IDENTITY_FIELDS)
    versions = records.groupBy(*match_fields).agg(
        F.min("record_id").alias("node"), F.count("*").alias("records")
    )
    # Normalized values contain no slashes, so a natural key link is unambiguous and never collides with an id link.
    link_keys = F.array(
        F.when(has_id, F.concat(F.lit("#"), "id")),
        F.when(has_identity, F.concat_ws("/", *map(fold, DIMENSIONS), "name")),
    )
    nodes = materialize(versions.withColumn("links", link_keys))

    node_links = nodes.select("node", F.explode("links").alias("link")).filter(
        F.col("link").isNotNull()
    )
    hubs = (
        node_links.groupBy("link")
        .agg(F.min("node").alias("hub"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = salted_join(node_links, hubs, hubs.select("link", "nodes")).select(
        "node", "hub"
    )

    with_root = nodes.join(connected_components(edges), "node", "left")
    with_key = with_root.select(
        *match_fields, "records", F.coalesce("root", "node").alias("key")
    )
    cluster_sizes = with_key.groupBy("key").agg(F.sum("records").alias("size"))
    with_size = salted_join(with_key, cluster_sizes, cluster_sizes)
    joined = salted_join(
        records.select("record_id", *match_fields),
        with_size,
        nodes.select(*match_fields, "records"),
        "left",
    )
    # Records with neither kind of link form singleton clusters, even if their fields match.
    has_link_key = has_id | has_identity
    return joined.select(
        "record_id",
        F.when(has_link_key, F.col("key"))
        .otherwise(F.col("record_id"))
        .alias("brewery_key"),
        F.when(has_link_key, F.col("size")).otherwise(1).alias("cluster_size"),
    )
