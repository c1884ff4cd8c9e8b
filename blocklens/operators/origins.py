"""Which ancestor of a remix introduced each of its smells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.operators.graph import trace_roots
from blocklens.session import written


def smell_origins(projects: DataFrame, smells: Sequence[str]) -> DataFrame:
    """Per remix and smell that it shows, the farthest ancestor that hands the smell down without a gap.

    A project shows a smell whose measure is above zero.  The chain goes from a remix to
    its parent while that is one of ``projects`` and shows the smell too.  ``known`` tells
    whether the chain ends where the smell began: at an original, or at a remix whose
    parent lacks the smell.  It is false where the parent is unknown or absent.  A chain
    that runs in a circle has no origin.

    Chains are followed for all smells at once by pointer jumping, so the number of rounds
    grows with the logarithm of the longest chain.

    Columns: _id, smell, origin_id, n_links, known.
    """
    shown = F.array_compact(F.array(*[F.when(F.col(s) > 0, F.lit(s)) for s in smells]))
    own = projects.select("_id", "original", shown.alias("shown"))
    parents = own.select(F.col("_id").alias("original"), F.col("shown").alias("parent_shows"))
    pairs = own.join(parents, "original", "left").select("_id", "original", "parent_shows", F.explode("shown").alias("smell"))

    is_original = F.coalesce(F.col("original") == F.col("_id"), F.lit(False))
    parent_has = F.array_contains("parent_shows", F.col("smell"))
    node = F.struct("_id", "smell")
    links = written(
        pairs.select(
            node.alias("node"),
            F.when(~is_original & parent_has, F.struct(F.col("original").alias("_id"), "smell")).otherwise(node).alias("parent"),
            (F.col("original").isNotNull() & ~is_original).alias("is_remix"),
            (is_original | F.coalesce(~parent_has, F.lit(False))).alias("known"),
        ),
        "smell-links",
    )
    traced = trace_roots(links, "node", "parent").where(F.col("status").isin("remix", "cycle"))
    ends = links.select(F.col("node").alias("root_id"), "known")
    inherited = traced.join(ends, "root_id", "left").select("node", "root_id", "depth", F.coalesce("known", F.lit(False)).alias("known"))
    introduced = links.where(F.col("is_remix") & (F.col("node") == F.col("parent"))).select("node", F.col("node").alias("root_id"), F.lit(0).alias("depth"), "known")
    return inherited.unionByName(introduced).select("node._id", "node.smell", F.col("root_id._id").alias("origin_id"), F.col("depth").alias("n_links"), "known")
