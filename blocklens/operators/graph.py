"""Graph operators over the remix links, as iterative DataFrame jobs.

Each loop runs join rounds until nothing changes and cuts the lineage of its state with
``DataFrame.checkpoint`` into the session's checkpoint folder, so a lost executor
recomputes at most one round.  A loop that reaches its safety limit raises an error; no
unfinished result is returned.

Aggregates are materialised before they are joined: Spark splits a hot key of a join only
if both sides are plain shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and truncate lineage in the reliable checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def trace_roots(links: DataFrame, node: str = "_id", parent: str = "original", max_rounds: int = 64) -> DataFrame:
    """Follow parent links from every node to the root of its chain by pointer jumping.

    A node whose parent is itself is an 'original' (depth 0).  A chain that reaches
    such a node after k links is a 'remix' of that root with depth k; one that meets
    a null parent is 'unknown'; one that reaches an absent node is 'dangling'; one
    that never ends is a 'cycle'.  Each round doubles how far every pending pointer
    reaches, so the number of rounds grows with the logarithm of the longest chain.
    Columns: node, root_id, depth, status.
    """
    base = links.select(F.col(node).alias("id"), F.col(parent).alias("p"))
    resolved = base.where(F.col("p").isNull() | (F.col("p") == F.col("id"))).select(
        "id",
        F.when(F.col("p").isNull(), F.lit("unknown")).otherwise(F.lit("original")).alias("status"),
        F.when(F.col("p").isNotNull(), F.col("id")).alias("root_id"),
        F.when(F.col("p").isNotNull(), F.lit(0)).alias("depth"),
    )
    pending = base.where(F.col("p").isNotNull() & (F.col("p") != F.col("id"))).select("id", F.col("p").alias("nxt"), F.lit(1).alias("d"))
    parts, pending = [_cut(resolved)], _cut(pending)
    known, rounds = parts[0], 0
    while not pending.isEmpty():
        if rounds == max_rounds:
            raise RuntimeError(f"remix chains are not resolved after {max_rounds} rounds")
        # One lookup table: what every node is known to lead to so far.
        state = known.select(
            "id", F.lit(True).alias("done"), "status", "root_id", "depth", F.lit(None).cast(pending.schema["nxt"].dataType).alias("nxt"), F.lit(None).cast("int").alias("d")
        ).unionByName(
            pending.select("id", F.lit(False).alias("done"), F.lit(None).cast("string").alias("status"), F.lit(None).cast(known.schema["root_id"].dataType).alias("root_id"), F.lit(None).cast("int").alias("depth"), "nxt", "d")
        )
        s = state.select(*[F.col(c).alias(f"s_{c}") for c in state.columns])
        step = _cut(pending.join(s, pending["nxt"] == s["s_id"], "left"))
        chained = F.col("s_status").isin("original", "remix")
        finished = step.where(F.col("s_id").isNull() | F.col("s_done")).select(
            "id",
            F.when(F.col("s_id").isNull(), F.lit("dangling")).when(chained, F.lit("remix")).otherwise(F.col("s_status")).alias("status"),
            F.when(chained, F.col("s_root_id")).alias("root_id"),
            F.when(chained, F.col("d") + F.col("s_depth")).alias("depth"),
        )
        pending = step.where(F.col("s_id").isNotNull() & ~F.col("s_done")).select("id", F.col("s_nxt").alias("nxt"), (F.col("d") + F.col("s_d")).alias("d"))
        rounds += 1
        if finished.isEmpty():
            # Nothing reached a known node: every remaining chain loops.
            break
        parts.append(finished)
        known = reduce(DataFrame.unionByName, parts)
    resolved = known
    cycles = pending.select("id", F.lit("cycle").alias("status"), F.lit(None).cast(resolved.schema["root_id"].dataType).alias("root_id"), F.lit(None).cast("int").alias("depth"))
    out = resolved.unionByName(cycles)
    return out.select(F.col("id").alias(node), "root_id", F.col("depth").cast("int").alias("depth"), "status")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """Connected components of an undirected graph by alternating large-star and
    small-star rounds (Kiveris et al., 2014).  Each node ends linked to the smallest
    node of its component.  Columns: node, component, size.
    """
    e = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col("u") != F.col("v"))
    e = _cut(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())

    def sym(x: DataFrame) -> DataFrame:
        x = x.where(F.col("u") != F.col("v"))
        return x.unionByName(x.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()

    def large_star(x: DataFrame) -> DataFrame:
        m = _cut(x.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
        return sym(x.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))

    def small_star(x: DataFrame) -> DataFrame:
        low = x.where(F.col("v") < F.col("u"))
        m = _cut(low.groupBy("u").agg(F.min("v").alias("m")))
        linked = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = m.select("u", F.col("m").alias("v"))
        # Nodes with no smaller neighbour keep their edges to larger ones.
        keep = x.join(m.select("u"), "u", "left_anti").where(F.col("v") > F.col("u"))
        return sym(linked.unionByName(own).unionByName(keep))

    def digest(x: DataFrame) -> tuple:
        """Number and hash sum of the edges; equal for equal edge sets."""
        return tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    before, rounds = digest(e), 0
    while before[0]:
        if rounds == max_rounds:
            raise RuntimeError(f"components are not complete after {max_rounds} rounds")
        e = _cut(small_star(_cut(large_star(e))))
        after, rounds = digest(e), rounds + 1
        if after == before:
            break
        before = after
    label = e.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "component").select(F.col("u").alias("node"), "component", F.col("size").cast("bigint"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w", damping: float = 0.85, tol: float = 1e-7, max_iter: int = 500, check_every: int = 10) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread uniformly.

    s(v) = (1 - d)/|V| + d * (sum_u s(u) w(u,v)/W(u) + sum_{W(u)=0} s(u)/|V|).
    Every step reads the previous scores from a checkpoint, so the plan of a step has
    a fixed size; every ``check_every`` steps the largest relative change of a score
    is compared with ``tol``.  Columns: node, score.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    nodes = _cut(e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct())
    out_w = _cut(e.groupBy("u").agg(F.sum("w").alias("w_out")))
    norm = _cut(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("w_out")).alias("p")))
    n = nodes.agg(F.count(F.lit(1)).alias("n"))
    has_out = out_w.select(F.col("u").alias("node"), F.lit(True).alias("has_out"))
    cur = _cut(nodes.crossJoin(F.broadcast(n)).select("node", (F.lit(1.0) / F.col("n")).alias("s"), "n").join(has_out, "node", "left"))
    snapshot = cur
    for it in range(1, max_iter + 1):
        dangling = cur.where(F.col("has_out").isNull()).agg(F.coalesce(F.sum("s"), F.lit(0.0)).alias("dm"))
        contrib = norm.join(cur.select(F.col("node").alias("u"), "s"), "u").groupBy("v").agg(F.sum(F.col("s") * F.col("p")).alias("c"))
        cur = _cut(
            cur.select("node", "n", "has_out")
            .join(contrib.withColumnRenamed("v", "node"), "node", "left")
            .crossJoin(F.broadcast(dangling))
            .select(
                "node",
                ((F.lit(1.0 - damping) / F.col("n")) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.col("dm") / F.col("n"))).alias("s"),
                "n",
                "has_out",
            )
        )
        if it % check_every == 0:
            delta = cur.alias("a").join(snapshot.alias("b"), "node").agg(F.max(F.abs(F.col("a.s") - F.col("b.s")) / F.col("b.s")).alias("d")).first()["d"]
            if delta is None or delta < tol:
                break
            snapshot = cur
    else:
        raise RuntimeError(f"scores have not converged after {max_iter} steps")
    total = cur.agg(F.sum("s").alias("t"))
    return cur.crossJoin(F.broadcast(total)).select("node", (F.col("s") / F.col("t")).alias("score"))
