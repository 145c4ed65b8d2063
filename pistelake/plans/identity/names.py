"""Detect names and registration numbers (UIDs) that do not uniquely identify a person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import normalise_name, is_known_uid
from pistelake.operators.graphs import connected_components
from pistelake.operators.joins import lookup_join
from pistelake.operators.similarity import one_edit_pairs
from pistelake.plans.facts.flatten import placings
from pistelake.sources.scratch import materialize


def find_name_uid_conflicts(results: DataFrame) -> DataFrame:
    """Find (name, UID) pairs where the name has multiple UIDs or the UID has multiple name spellings."""
    pairs = materialize(
        placings(results, ["name", "uid"])
        .filter(is_known_uid(F.col("uid")) & (F.col("name") != ""))
        .groupBy("name", "uid")
        .agg(F.count_distinct("event_key").alias("events"))
    )
    pairs_with_counts = pairs
    for key, count_column in (("name", "uids_of_name"), ("uid", "names_of_uid")):
        ambiguous = (
            pairs.groupBy(key)
            .agg(F.count("*").alias(count_column))
            .filter(F.col(count_column) > 1)
        )
        pairs_with_counts = lookup_join(
            pairs_with_counts, ambiguous, [key], "left"
        ).fillna(1, [count_column])
    has_multiple_uids = F.col("uids_of_name") > 1
    has_multiple_names = F.col("names_of_uid") > 1
    conflict = (
        F.when(has_multiple_uids & has_multiple_names, "both")
        .when(has_multiple_uids, "shared_name")
        .otherwise("several_spellings")
    )
    return pairs_with_counts.filter(has_multiple_uids | has_multiple_names).withColumn(
        "conflict", conflict
    )


def find_name_variant_pairs(results: DataFrame) -> DataFrame:
    """Find all pairs of normalised names at edit distance 1 and flag those that share a UID."""
    occurrences = materialize(
        placings(results, ["name", "uid"])
        .withColumns(
            {
                "name": normalise_name(F.col("name")),
                "uid": F.when(is_known_uid(F.col("uid")), F.col("uid")),
            }
        )
        .filter(F.col("name") != "")
    )
    names = materialize(
        occurrences.groupBy("name").agg(F.count_distinct("event_key").alias("events"))
    )
    pairs = materialize(one_edit_pairs(names.select("name")).toDF("name_a", "name_b"))

    name_uids = occurrences.select("name", "uid").dropna().distinct()
    pairs_with_uid_a = lookup_join(pairs, name_uids, {"name_a": "name"})
    shared_uid_pairs = lookup_join(
        pairs_with_uid_a, name_uids, {"name_b": "name", "uid": "uid"}, "left_semi"
    )
    shared_uid_pairs = (
        shared_uid_pairs.select(*pairs.columns)
        .distinct()
        .withColumn("shared_uid", F.lit(True))
    )
    enriched_pairs = pairs
    for side in ("a", "b"):
        enriched_pairs = lookup_join(
            enriched_pairs,
            names.toDF("name", f"events_{side}"),
            {f"name_{side}": "name"},
        )
    return enriched_pairs.join(shared_uid_pairs, pairs.columns, "left").fillna(
        False, ["shared_uid"]
    )


def cluster_uids(results: DataFrame) -> DataFrame:
    """Cluster UIDs that are linked, directly or transitively, by the same normalised name and region."""
    registered_placings = placings(results, ["uid", "name", "region"]).filter(
        is_known_uid(F.col("uid"))
    )
    identities = (
        registered_placings.filter(F.col("region") != "")
        .select("uid", "name", "region")
        .distinct()
    )
    identities = materialize(
        identities.withColumn("name", normalise_name(F.col("name")))
    ).filter(F.col("name") != "")
    # Linking each UID to the minimum UID of its (name, region) group connects the group without generating all pairs.
    min_uids = identities.groupBy("name", "region").agg(F.min("uid").alias("b"))
    edges = lookup_join(identities, min_uids, ["name", "region"]).select(
        F.col("uid").alias("a"), "b"
    )
    components = connected_components(edges)

    labelled = lookup_join(
        registered_placings.select("uid", "event_key"),
        components,
        {"uid": "vertex"},
        "left",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "uid"))
    members = labelled.select("component", "uid").distinct()
    cluster_sizes = members.groupBy("component").agg(
        F.min("uid").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    event_counts = labelled.groupBy("component").agg(
        F.count_distinct("event_key").alias("cluster_events")
    )
    return lookup_join(
        members, cluster_sizes.join(event_counts, "component"), ["component"]
    ).drop("component")
