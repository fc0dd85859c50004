"""Linkage jobs: groups of users tied by shared cards, and raw user rows of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components, link_to_group_first


def shared_card_user_groups(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Users tied together, directly or through others, by paying with the same cards.

    Nodes are users and cards, edges the order rows naming both. One row per user of a group
    with at least two distinct users: the group's smallest user id, its users and its cards.
    """
    pairs = orders.where(F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull()) \
        .select(F.concat(F.lit("u:"), "user_uuid").alias("a"), F.concat(F.lit("c:"), "card_number").alias("b")) \
        .distinct()
    comp = connected_components(spark, pairs)
    nodes = comp.select(
        "component",
        F.when(F.col("node").startswith("u:"), F.substring("node", 3, 1 << 30)).alias("user_uuid"),
        F.when(F.col("node").startswith("c:"), F.lit(1)).alias("_card"))
    groups = nodes.groupBy("component").agg(
        F.min("user_uuid").alias("group_id"), F.count("user_uuid").alias("group_users"),
        F.count("_card").alias("group_cards"))
    users = nodes.where(F.col("user_uuid").isNotNull()).select("component", "user_uuid")
    return users.join(groups.where(F.col("group_users") >= 2), on="component") \
        .select("user_uuid", "group_id", "group_users", "group_cards")


def identity_keys(legacy_users: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Each raw user row with its comparable e-mail and phone, or null where they cannot link.

    E-mails are trimmed of white space and lower-cased; empty ones and the text ``null`` in any
    case never link. Phones keep their ASCII digits and link only with at least
    ``min_phone_digits`` of them.
    """
    email = F.lower(F.regexp_replace("email_address", r"(?U)^\s+|\s+\z", ""))
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    return legacy_users.select(
        "index",
        F.when((email != "") & (email != "null"), email).alias("email_key"),
        F.when(F.length(phone) >= min_phone_digits, phone).alias("phone_key"))


def user_identity_clusters(spark: SparkSession, legacy_users: DataFrame) -> DataFrame:
    """Clusters of raw user rows linked by a shared e-mail or phone, followed transitively.

    One row per user row in a cluster of two or more: the cluster's smallest index and size.
    Each row links to the first row of its e-mail and of its phone group, which gives the same
    clusters as linking every pair.
    """
    keys = identity_keys(legacy_users)
    edges = link_to_group_first(keys, "index", "email_key").unionByName(
        link_to_group_first(keys, "index", "phone_key"))
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_rows"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("index"), F.col("component").alias("cluster_id"), "cluster_rows")
