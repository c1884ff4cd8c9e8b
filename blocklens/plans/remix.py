"""Remix-graph queries: chains back to root originals, families, creator communities
and creator influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.operators.graph import connected_components, pagerank, trace_roots
from blocklens.sources.collections import read_table


def _current(spark: SparkSession, location: str) -> DataFrame:
    return latest_per_key(read_table(spark, location, "project_metadata"), "_id", "crawled_at", ["_id", "creator", "original"])


def remix_roots_of(current: DataFrame) -> DataFrame:
    return trace_roots(current.select("_id", "original"))


def family_sizes(roots: DataFrame) -> DataFrame:
    """Per root original with remixes: descendants, direct remixes and the deepest level."""
    return (
        roots.where(F.col("status") == "remix")
        .groupBy("root_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("descendants"),
            F.count_if(F.col("depth") == 1).cast("bigint").alias("direct_remixes"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )


def depth_histogram(roots: DataFrame) -> DataFrame:
    return roots.groupBy("status", "depth").agg(F.count(F.lit(1)).cast("bigint").alias("n_projects"))


def creator_edges(current: DataFrame) -> DataFrame:
    """(remixer, remixed) creator pairs, one per remix of a current project by another creator."""
    child = current.where(F.col("original").isNotNull() & (F.col("original") != F.col("_id"))).select(F.col("creator").alias("src"), F.col("original").alias("pid"))
    parent = current.select(F.col("_id").alias("pid"), F.col("creator").alias("dst"))
    return child.join(parent, "pid").where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst")


def remix_roots(spark: SparkSession, location: str) -> DataFrame:
    return remix_roots_of(_current(spark, location))


def remix_family_sizes(spark: SparkSession, location: str) -> DataFrame:
    return family_sizes(remix_roots(spark, location))


def remix_depth_histogram(spark: SparkSession, location: str) -> DataFrame:
    return depth_histogram(remix_roots(spark, location))


def creator_remix_components(spark: SparkSession, location: str) -> DataFrame:
    edges = creator_edges(_current(spark, location)).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return connected_components(edges).select(F.col("node").alias("creator"), "component", "size")


def creator_influence_rank(spark: SparkSession, location: str) -> DataFrame:
    weighted = creator_edges(_current(spark, location)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    return pagerank(weighted).select(F.col("node").alias("creator"), "score")
