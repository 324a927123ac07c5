"""Duplicate detection for candidate records that likely refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from hirelake.functions.text import folded, concat_name
from hirelake.operators.graph import connected_components
from hirelake.operators.relational import drop_singleton_keys, union_all
from hirelake.operators.similarity import find_min_partners, find_similar_pairs
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize


def _names_blocked_by_email(candidates: DataFrame) -> DataFrame:
    name = trim(concat_name(folded("first_name"), folded("last_name")))
    records = candidates.select(
        col("candidate_id").alias("id"), col("email").alias("block"), name.alias("text")
    )
    return records.filter((col("block") != "") & (col("text") != ""))


def near_duplicate_pairs(candidates: DataFrame, min_similarity: int = 85) -> DataFrame:
    """Find all record pairs with the same email and a name similarity of at least ``min_similarity`` percent."""
    pairs = find_similar_pairs(_names_blocked_by_email(candidates), min_similarity)
    return pairs.withColumnsRenamed(
        {"low_id": "candidate_id", "high_id": "match_candidate_id", "block": "email"}
    )


def find_lowest_duplicate_ids(
    candidates: DataFrame, min_similarity: int = 85
) -> DataFrame:
    """Return each near-duplicate record with its lowest matching ID as ``related_id``, without enumerating pairs."""
    return find_min_partners(_names_blocked_by_email(candidates), min_similarity).toDF(
        "candidate_id", "related_id"
    )


def _build_contact_edges(candidates: DataFrame, min_phone_digits: int) -> DataFrame:
    """Build an edge from each record to the lowest candidate ID with the same email, phone or LinkedIn URL.

    This yields the same connected components as all-pairs edges, with only one edge per record and shared contact.
    """
    digits = regexp_replace("phone", "[^0-9]+", "")
    contact_values = array(
        "email",
        when(length(digits) >= min_phone_digits, digits),
        folded("linkedin_url"),
    )
    contacts = candidates.select(
        "candidate_id", posexplode(contact_values).alias("field", "contact")
    )
    shared = materialize(
        drop_singleton_keys(contacts.filter(col("contact") != ""), "contact"),
        "shared-contacts",
    )
    min_ids = shared.groupBy("contact", "field").agg(
        F.min("candidate_id").alias("lowest_id")
    )
    return lookup_join(shared, min_ids, ["contact", "field"]).select(
        "candidate_id", "lowest_id"
    )


def identity_clusters(candidates: DataFrame, min_phone_digits: int = 8) -> DataFrame:
    """Cluster records connected by shared contact details. ``cluster_id`` is the cluster's lowest candidate ID."""
    members = connected_components(
        _build_contact_edges(candidates, min_phone_digits)
    ).toDF("candidate_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("candidate_id", col("cluster_id"))
    clustered = union_all([lookup_join(members, cluster_sizes, "cluster_id"), roots])
    return (
        candidates.select("candidate_id")
        .join(clustered, "candidate_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "candidate_id"))
        .fillna(1, "cluster_size")
    )
