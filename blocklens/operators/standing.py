"""Where each project stands among its peers, smell by smell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.scalars import pct
from blocklens.operators.aggregates import running_counts
from blocklens.operators.measures import to_long
from blocklens.session import written


def standing(projects: DataFrame, smells: Sequence[str], peers: Sequence[str] = ("size_level", "mastery_level")) -> DataFrame:
    """Per project and smell with a known measure: how many peers have a lower one.

    Peers agree in the ``peers`` columns; a project is its own peer.  Ranks are computed
    once per distinct measure, so the many projects that share one (mostly 0) are counted
    before they are shuffled.  The ranks are stored before projects look them up, which
    lets Spark split that join where most projects ask for the same measure.

    Columns: _id, smell, peers..., measure, n_peers, n_lower, pct_lower.
    """
    long = to_long(projects, ["_id", *peers], smells, value="measure").where(F.col("measure").isNotNull())
    group = [*peers, "smell"]
    counted = running_counts(long.groupBy(*group, "measure").agg(F.count(F.lit(1)).alias("_cnt")), group, "measure")
    ranks = written(counted.select(*group, "measure", F.col("_n").alias("n_peers"), (F.col("_upto") - F.col("_cnt")).alias("n_lower")), "ranks")
    placed = long.join(ranks, [*group, "measure"])
    return placed.select("_id", "smell", *peers, "measure", "n_peers", "n_lower", pct("n_lower", "n_peers").alias("pct_lower"))
