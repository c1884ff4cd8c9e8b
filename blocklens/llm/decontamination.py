"""Find passages of benchmark items in training documents.

An item's windows are its runs of ten consecutive words.  Any ten words in a row hold
a whole block of five that starts at a multiple of five, so a document's words are cut
into such blocks, and each is looked up in a broadcast hash set of the benchmark's
five-word runs.  Only around a block that is found are windows formed and compared.

Everything is built from Spark's own functions.  The documents are read once and their
texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.work import stored
from blocklens.session import table_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_BYTES = 100_000_000
BLOCKS = "array<struct<g:int,hash:bigint,begin:int,near:array<string>>>"


def normalised_words(text: str) -> Column:
    """Lower-cased words: runs of a to z, digits and characters beyond ASCII."""
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _small(table: DataFrame, size: Column) -> DataFrame:
    """The table with a broadcast hint if its measured rows fit; otherwise Spark shuffles both sides."""
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= MAX_BROADCAST_BYTES else table


def _runs(words: str, size: Column | int) -> Column:
    """All runs of ``size`` consecutive words of an array column."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(words, i + 1, size)))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """window (words joined by a blank), its number of words n, and the items that hold it.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(size)))
    windows = items.select("item", "n", F.explode(_runs("words", F.col("n"))).alias("window"))
    return windows.groupBy("n", "window").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Which words of each document stand in a passage of a benchmark item.

    A passage is a window of ``size`` consecutive item words, or a whole shorter item.
    Null and empty texts have no words.  Repeated rows are reported each; repeated items
    count once per item_id; an empty benchmark hits nothing.  Other columns are ignored.

    Columns: doc_id, n_words, n_hit (words inside any occurrence), n_items (items with
    occurring windows), items_sha256 (of their sorted, comma-joined ids), contaminated,
    items.
    """
    windows = stored(benchmark_windows(benchmark, size), "windows")
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())
    # A window of n words always covers a block of half its length that starts at a multiple of it.
    blocks = {g: [n for n in lengths if (n + 1) // 2 == g] for g in sorted({(n + 1) // 2 for n in lengths})}
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), normalised_words("text").alias("words"))

    def cut(g: int) -> Column:
        def block(i: Column) -> Column:
            begin = F.greatest(i * g - g, F.lit(0))
            return F.struct(F.lit(g).alias("g"), F.xxhash64(F.slice("words", i * g + 1, g)).alias("hash"), begin.alias("begin"), F.slice("words", begin + 1, i * g + 2 * g - begin).alias("near"))

        count = F.floor(F.size("words") / g).cast("int")
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), block)).otherwise(F.array().cast(BLOCKS))

    # One more entry without a block keeps documents in which nothing is found.  Its keys
    # differ from row to row, here and below, so that a shuffle spreads these entries.
    none = F.array(F.struct(F.lit(0).alias("g"), F.col("row").alias("hash"), F.lit(0).alias("begin"), F.array().cast("array<string>").alias("near")))
    cuts = words.select("doc_id", "row", F.size("words").alias("n_words"), F.inline(F.concat(none, *[cut(g) for g in blocks])))
    known = [windows.where(F.col("n").isin(ns)).select(F.lit(g).alias("g"), F.explode(_runs("window", g)).alias("run")).select("g", F.xxhash64("run").alias("hash")) for g, ns in blocks.items()]
    start = docs.sparkSession.range(0).select(F.lit(0).alias("g"), F.col("id").alias("hash"))
    runs = reduce(DataFrame.unionByName, known, start).distinct().withColumn("known", F.lit(True))
    found = cuts.join(_small(runs, F.lit(16)), ["g", "hash"], "left").where(F.col("known") | (F.col("g") == 0))

    def attempts(g: int, n: int) -> Column:
        return F.when(F.col("g") == g, F.transform(_runs("near", n), lambda w, i: F.struct((F.col("begin") + i).alias("at"), F.lit(n).alias("n"), w.alias("window"))))

    tried = [attempts(g, n) for g, ns in blocks.items() for n in ns]
    nothing = F.array().cast("array<struct<at:int,n:int,window:array<string>>>")
    tries = found.select("doc_id", "row", "n_words", F.inline_outer(F.concat(nothing, *[F.coalesce(t, nothing) for t in tried])))
    keyed = tries.withColumns({"n": F.coalesce("n", F.lit(0)), "window": F.coalesce("window", F.array(F.col("row").cast("string")))})
    hits = keyed.join(_small(windows, 50 + F.octet_length(F.concat_ws(",", "window", "items"))), ["n", "window"], "left")
    each = hits.groupBy("row", "doc_id").agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("at", (F.col("at") + F.col("n")).alias("end"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )
    return each.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "items",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` whose doc_id has no passage of a benchmark item; rows without an id stay."""
    dirty = find_contamination(docs, benchmark, size).where("contaminated").select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_contamination(spark.read.parquet(table_path(location, "documents")), spark.read.parquet(table_path(location, "benchmark")))
