"""Customer identity resolution across CRM and ERP key spellings.

Every record contributes tokens: a CRM record its customer id and its
normalized customer number, an ERP row its normalized customer id. Two
records belong to one identity when they share a token, directly or through
other records, i.e. identities are the connected components of the graph
whose edges join the two tokens of each CRM record.

Components are found by minimum-label propagation over the edge list: each
round every token takes the smallest label among itself and its neighbours,
until no label changes. The rounds needed equal the graph's diameter, which
for identity graphs is a handful; each round is a join and a partially
aggregated group-by, and its result is checkpointed to the shared folder so
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import strip_key_prefix


def normalized_number(c: Column) -> Column:
    """Customer number spelled one way: no edge spaces, no hyphens, upper
    case. A blank number is no key: NULL."""
    return F.nullif(F.upper(F.replace(F.trim(c), F.lit("-"), F.lit(""))), F.lit(""))


def record_tokens(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per source record: source, raw key, customer id and the tokens
    (``id_token``, ``key_token``) that link it."""
    crm_rows = crm.select(
        F.lit("crm_cust_info").alias("source"),
        F.col("cst_key").alias("source_key"),
        F.col("cst_id").cast("long").alias("cst_id"),
        F.when(F.col("cst_id").isNotNull(), F.concat(F.lit("id:"), F.col("cst_id").cast("string"))).alias("id_token"),
        F.concat(F.lit("key:"), normalized_number(F.col("cst_key"))).alias("key_token"),
    )
    demo_rows = demographics.select(
        F.lit("erp_cust_az12").alias("source"),
        F.col("cid").alias("source_key"),
        F.lit(None).cast("long").alias("cst_id"),
        F.lit(None).cast("string").alias("id_token"),
        F.concat(F.lit("key:"), normalized_number(strip_key_prefix(F.trim(F.col("cid")), "NAS"))).alias("key_token"),
    )
    loc_rows = locations.select(
        F.lit("erp_loc_a101").alias("source"),
        F.col("cid").alias("source_key"),
        F.lit(None).cast("long").alias("cst_id"),
        F.lit(None).cast("string").alias("id_token"),
        F.concat(F.lit("key:"), normalized_number(F.col("cid"))).alias("key_token"),
    )
    return crm_rows.unionByName(demo_rows).unionByName(loc_rows)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint: bool = True) -> DataFrame:
    """(node, component) where component is the smallest node of its
    connected component. ``edges`` are undirected (src, dst) pairs."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    sym = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    if checkpoint:
        sym = sym.checkpoint()
    labels = sym.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        incoming = sym.join(labels, sym["a"] == labels["node"]).select(F.col("b").alias("node"), F.col("label"))
        new = (
            labels.unionByName(incoming).groupBy("node").agg(F.min("label").alias("label"))
        )
        new = new.checkpoint() if checkpoint else new.cache()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def identity_clusters(crm: DataFrame, demographics: DataFrame, locations: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each CRM, demographics and location record with its identity: the
    smallest token of its component. Records sharing no token with anything
    form identities of their own."""
    records = record_tokens(crm, demographics, locations)
    edges = records.where(F.col("id_token").isNotNull()).select(F.col("id_token").alias("src"), F.col("key_token").alias("dst"))
    components = connected_components(edges, checkpoint=checkpoint)
    # A record without any key is an identity of its own.
    token = F.coalesce("key_token", "id_token", F.concat(F.lit("row:"), F.uuid()))
    joined = records.withColumn("__token", token).join(
        components, F.col("__token") == components["node"], "left"
    )
    return joined.select(
        F.coalesce(F.col("component"), F.col("__token")).alias("identity_id"),
        "source", "source_key", "cst_id",
        F.col("key_token").substr(F.lit(5), F.lit(2147483647)).alias("normalized_key"),
    )
