"""Quality rules with an isolation forest: documents whose statistics stand apart go.

Trees split the statistics of documents at random places.  A document that is alone
after few splits has unusual statistics; its mean path length gives a score between
0 and 1.  Labelled documents tell from which score on a document is poor.

One forest looks at the statistics in which poor documents usually differ, together.
Each other statistic of what a text is made of has a forest of its own, which finds
documents far outside of what good ones show, whether or not labels have such a case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.text_rules import COUNTS, document_counts, shape
from blocklens.llm.work import bounded_sample, stored
from blocklens.session import table_path

# Columns of shape() that a forest looks at: first word length, symbols and marks together,
# then words per line, capitals, digits and long words one by one, as in one forest they
# would blur the first three.  Repetition and length are left to the base rule, because
# good documents vary widely in both.
VIEWS = ([1, 2, 8], [5], [6], [7], [11])

RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a search in a random tree of n rows ends."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


class IsolationForest:
    """Random trees over rows of numbers, each grown from ``rows_per_tree`` of them.

    With a ``margin``, splits also fall outside the rows' range, by up to that many times
    its width, so that values beyond all known ones score higher than these.
    """

    def __init__(self, rows: np.ndarray, trees: int = 200, rows_per_tree: int = 256, seed: int = 7, margin: float = 0.0) -> None:
        random = np.random.default_rng(seed)
        self.size = min(rows_per_tree, len(rows))
        self.trees = [self._grow(rows[random.choice(len(rows), self.size, replace=False)], random, margin) for _ in range(trees if len(rows) else 0)]

    @staticmethod
    def _grow(rows: np.ndarray, random: np.random.Generator, margin: float) -> tuple[np.ndarray, ...]:
        limit = int(np.ceil(np.log2(max(len(rows), 2))))
        column, cut, left, depth = [], [], [], []

        def add(value: float) -> int:
            column.append(-1), cut.append(0.0), left.append(0), depth.append(value)
            return len(column) - 1

        waiting = [(add(0.0), rows, 0)]
        while waiting:
            node, part, level = waiting.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(0), np.zeros(0))
            varied = np.flatnonzero(high > low)
            if level == limit or not len(varied):
                depth[node] = level + float(_usual_depth(np.array(len(part))))
                continue
            c = int(random.choice(varied))
            beyond = margin * (high[c] - low[c])
            at = float(random.uniform(low[c] - beyond, high[c] + beyond))
            below = part[:, c] <= at
            column[node], cut[node], left[node] = c, at, add(0.0)
            add(0.0)
            waiting += [(left[node], part[below], level + 1), (left[node] + 1, part[~below], level + 1)]
        return np.array(column), np.array(cut), np.array(left), np.array(depth)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits isolate, below 0.5 for usual ones."""
        total = np.zeros(len(rows))
        for column, cut, left, depth in self.trees:
            node = np.zeros(len(rows), np.int64)
            while True:
                c = column[node]
                open_ = np.flatnonzero(c >= 0)
                if not len(open_):
                    break
                at = node[open_]
                node[open_] = left[at] + (rows[open_, c[open_]] > cut[at])
            total += depth[node]
        return 2 ** (-total / max(len(self.trees), 1) / max(float(_usual_depth(np.array(self.size))), 1e-9))


def calibrated_threshold(scores: np.ndarray, good: np.ndarray, keep: float) -> float:
    """The score above which documents are poor, chosen on labelled rows.

    It separates good from poor rows best (share of poor rows above it less share of
    good rows above it) among those that keep at least ``keep`` of the good rows.
    """
    if not good.any() or good.all():
        return 1.0
    cuts = np.unique(np.concatenate([np.quantile(scores[good], np.linspace(keep, 1, 200)), scores.max(keepdims=True)]))
    cuts = cuts[cuts >= np.quantile(scores[good], keep)]
    gain = [(scores[~good] > c).mean() - (scores[good] > c).mean() for c in cuts]
    return float(cuts[int(np.argmax(gain))])


def fitted_forests(values: np.ndarray, good: np.ndarray, keep: float) -> list[tuple[list[int], IsolationForest, float]]:
    """For each of VIEWS its columns, its forest and the score above which documents are poor."""
    if not good.any():
        return []
    # Splits isolate only what is rare, so poor rows are thinned to one in twenty good ones.
    rows = np.concatenate([values[good], values[~good][: good.sum() // 20]])
    forest = IsolationForest(rows[:, VIEWS[0]])
    out = [(VIEWS[0], forest, calibrated_threshold(forest.score(values[:, VIEWS[0]]), good, keep))]
    for view in VIEWS[1:] if not good.all() else ():
        forest = IsolationForest(values[good][:, view], trees=50, margin=1.0)
        out.append((view, forest, float(forest.score(values[good][:, view]).max())))
    return out


def judged(forests: list[tuple[list[int], IsolationForest, float]], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the score that exceeds its limit most, or comes closest to it, and whether it exceeds it."""
    if not forests:
        return np.zeros(len(values)), np.zeros(len(values), bool)
    scores = np.stack([forest.score(values[:, view]) for view, forest, _ in forests])
    excess = scores - np.array([[limit] for _, _, limit in forests])
    return scores[excess.argmax(axis=0), np.arange(len(values))], excess.max(axis=0) > 0


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, keep: float = 0.99) -> DataFrame:
    """Rule statistics of every whole text and whether the document is kept.

    A document fails the base rule with fewer than 50 words, or if more than half of
    its words stand in three-word windows that occur twice or more.  Of the others the
    isolation forests drop those that one of them scores above its threshold.  Forests
    and thresholds come from at most ``max_labelled`` rows of ``labels`` (doc_id, quality), taken by
    hash; without both kinds of labels only the base rule applies.

    A null text has no words.  Repeated rows are judged each; other columns are
    ignored.  Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, anomaly.
    """
    counts = stored(document_counts(docs), "rule-counts").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    fit = bounded_sample(counts.where(~F.col("base_failed")).join(known, "doc_id"), "doc_id", max_labelled)
    good = fit["quality"].to_numpy() == 1
    model = docs.sparkSession.sparkContext.broadcast(fitted_forests(shape(fit[list(COUNTS)].to_numpy()), good, keep))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(i + 2).to_numpy() for i in range(len(COUNTS))], axis=1)
            anomaly, poor = judged(model.value, shape(values))
            kept = ~batch.column(1).to_numpy(zero_copy_only=False) & ~poor
            shown = [batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", *RULES, "base_failed")]
            yield pa.RecordBatch.from_arrays([*shown, pa.array(kept), pa.array(anomaly)], ["doc_id", *RULES, "base_failed", "kept", "anomaly"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rules = ", ".join(f"{c} long" for c in RULES)
    return counts.select("doc_id", "base_failed", *COUNTS).mapInArrow(judge, f"doc_id {kind}, {rules}, base_failed boolean, kept boolean, anomaly double")


def document_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Quality rules over the documents table, calibrated on the labels table."""
    return apply_quality_rules(spark.read.parquet(table_path(location, "documents")), spark.read.parquet(table_path(location, "labels")))
