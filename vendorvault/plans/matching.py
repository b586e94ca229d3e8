"""Duplicate-supplier detection over current vendors: similar names and shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorvault.operators.components import connected_components
from vendorvault.operators.similarity import jaccard_self_join
from vendorvault.plans.history_views import current_vendor_master
from vendorvault.schema import LOCATION_COLUMNS
from vendorvault.session import checkpoint_dir
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse


def name_grams(name) -> F.Column:
    """Distinct three-character substrings of the name's letters and digits (the whole key if shorter)."""
    key = F.regexp_replace(name, r"[^\p{L}\p{Nd}]", "")
    n = F.length(key)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(key, i, 3))
    return F.when(n < 3, F.array(key)).otherwise(F.array_distinct(grams))


def near_duplicate_vendors(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current vendors in one location whose name grams have Jaccard >= ``threshold``."""
    return near_duplicate_pairs(_current(tables.vendor_history(spark, folder)), threshold)


def _current(h: DataFrame) -> DataFrame:
    return h.filter((F.col("IS_CURRENT") == 1) & F.col("VENDOR_ID").isNotNull())


def near_duplicate_pairs(current: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``vendor_a < vendor_b, similarity`` over current rows with a name and a full location."""
    current = current.filter(
        F.col("VENDOR_NAME").isNotNull()
        & F.col("CITY").isNotNull()
        & F.col("STATE").isNotNull()
        & F.col("COUNTRY").isNotNull()
    )
    items = current.select(*LOCATION_COLUMNS, "VENDOR_ID", name_grams(F.col("VENDOR_NAME")).alias("grams"))
    pairs = jaccard_self_join(items, LOCATION_COLUMNS, "VENDOR_ID", "grams", threshold)
    return pairs.select(F.col("item_a").alias("vendor_a"), F.col("item_b").alias("vendor_b"), "similarity")


def contact_links(current: DataFrame, columns: list[str]) -> DataFrame:
    """Edges joining each vendor to the smallest vendor sharing one of its contact values.

    Linking every member of a value group to the group's minimum gives a star per
    value, so a contact shared by many vendors adds one edge per vendor rather
    than one per pair.
    """
    edges = None
    for c in columns:
        members = current.filter(F.col(c).isNotNull()).select(F.col(c).alias("_v"), "VENDOR_ID").distinct()
        hubs = members.groupBy("_v").agg(F.min("VENDOR_ID").alias("_hub"))
        star = members.join(hubs, "_v").filter(F.col("VENDOR_ID") != F.col("_hub")).select(
            F.col("VENDOR_ID").alias("src"), F.col("_hub").alias("dst")
        )
        edges = star if edges is None else edges.unionByName(star)
    return edges


def vendor_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Current vendors linked by a shared phone or e-mail, directly or through others."""
    return identity_clusters(_current(tables.vendor_history(spark, folder)))


def identity_clusters(current: DataFrame) -> DataFrame:
    """``VENDOR_ID, cluster_id, cluster_size`` for current vendors sharing contacts."""
    edges = contact_links(current, ["PHONE", "CONTACT_EMAIL"])
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("VENDOR_ID"), F.col("label").cast("int").alias("cluster_id"), "cluster_size"
    )


def _shares(pairs: DataFrame, current: DataFrame, column: str) -> DataFrame:
    """The pairs whose two vendors have a current row with the same non-NULL ``column``."""
    values = current.filter(F.col(column).isNotNull()).select("VENDOR_ID", F.col(column).alias("_v")).distinct()
    a = values.select(F.col("VENDOR_ID").alias("vendor_a"), "_v")
    b = values.select(F.col("VENDOR_ID").alias("vendor_b"), "_v")
    return pairs.select("vendor_a", "vendor_b").join(a, "vendor_a").join(b, ["vendor_b", "_v"], "left_semi").select(
        "vendor_a", "vendor_b", F.lit(True).alias(f"_{column}")
    ).distinct()


def vendor_merge_candidates(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate vendor pairs with the contact evidence that they are one supplier.

    Each pair of similar names in one location is checked for a shared phone, a
    shared e-mail and membership of one identity cluster (linked by contacts,
    possibly through other vendors); ``evidence`` counts the signals, the name
    included, so a data steward can work through the strongest candidates first.
    """
    current = _current(tables.vendor_history(spark, folder))
    checkpoint_dir(spark)
    pairs = near_duplicate_pairs(current, threshold).checkpoint()  # searched once, read by every kind of evidence
    clusters = identity_clusters(current).select("VENDOR_ID", "cluster_id")
    ca = clusters.select(F.col("VENDOR_ID").alias("vendor_a"), F.col("cluster_id").alias("_ca"))
    cb = clusters.select(F.col("VENDOR_ID").alias("vendor_b"), F.col("cluster_id").alias("_cb"))
    flagged = (
        pairs.join(_shares(pairs, current, "PHONE"), ["vendor_a", "vendor_b"], "left")
        .join(_shares(pairs, current, "CONTACT_EMAIL"), ["vendor_a", "vendor_b"], "left")
        .join(ca, "vendor_a", "left")
        .join(cb, "vendor_b", "left")
    )
    phone = F.coalesce(F.col("_PHONE"), F.lit(False))
    email = F.coalesce(F.col("_CONTACT_EMAIL"), F.lit(False))
    cluster = F.coalesce(F.col("_ca") == F.col("_cb"), F.lit(False))
    return flagged.select(
        "vendor_a",
        "vendor_b",
        F.col("similarity").alias("name_similarity"),
        phone.alias("shared_phone"),
        email.alias("shared_email"),
        cluster.alias("same_identity_cluster"),
        (F.lit(1) + phone.cast("int") + email.cast("int") + cluster.cast("int")).alias("evidence"),
    )


def golden_records(members: DataFrame) -> DataFrame:
    """One record per ``golden_id``: newest known contact values, one member's whole address, summed measures."""
    newest = F.struct("START_DATE", "VENDOR_SK")
    single = ["VENDOR_NAME", "CONTACT_NAME", "CONTACT_EMAIL", "PHONE"]
    located = F.coalesce(*LOCATION_COLUMNS).isNotNull()
    merged = members.groupBy("golden_id").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in single],
        F.max_by(F.struct(*LOCATION_COLUMNS), F.when(located, newest)).alias("_address"),
        F.sum("TOTAL_ORDERS").alias("TOTAL_ORDERS"),
        F.sum("PROJECTED_AMOUNT").alias("PROJECTED_AMOUNT"),
    )
    address = [F.col(f"_address.{c}").alias(c) for c in LOCATION_COLUMNS]
    return merged.select("golden_id", "members", *single, *address, "TOTAL_ORDERS", "PROJECTED_AMOUNT")


def merge_duplicate_vendors(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the vendors of each identity cluster into one golden record.

    A vendor outside all clusters becomes a golden record of its own. The crosswalk from
    every current vendor id to its golden id is stored beside the records.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    clusters = vendor_identity_clusters(spark, folder).select("VENDOR_ID", "cluster_id")
    master = current_vendor_master(spark, folder).join(clusters, "VENDOR_ID", "left")
    members = master.withColumn("golden_id", F.coalesce("cluster_id", "VENDOR_ID"))
    warehouse.write("vendor_crosswalk", members.select("VENDOR_ID", "golden_id"))
    warehouse.write("golden_vendors", golden_records(members))
    return warehouse.read("golden_vendors")
