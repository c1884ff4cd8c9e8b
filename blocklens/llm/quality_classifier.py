"""A quality classifier from trusted good documents and unlabelled text.

Positive-unlabelled learning: documents labelled good are the positives; all other
text is a mix of good and poor in which good documents have a known share, the class
prior.  The classifier minimises the non-negative unbiased risk: the estimated loss on
poor documents, which is the loss on the mix less what its good part causes, may not
fall below zero.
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

CUTS_PER_FEATURE = 12


class PositiveUnlabelledModel:
    """Logistic regression on binned features, fitted by gradient steps on the non-negative risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> None:
        self.cuts = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0.01, 0.99, CUTS_PER_FEATURE), axis=0)
        p, u = self._binned(positive), self._binned(unlabelled)
        w, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
        for t in range(1, steps + 1):
            # Logistic loss: l(z) = log(1 + e^-z) for good, l(-z) for poor documents.
            on_p, on_u = p @ w, u @ w
            as_good = -p.T @ _sigmoid(-on_p) / len(p) * prior
            of_p, of_u = p.T @ _sigmoid(on_p) / len(p) * prior, u.T @ _sigmoid(on_u) / len(u)
            poor_risk = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
            # With a negative estimate the step goes back, away from overfitting the mix.
            gradient = (as_good + of_u - of_p if poor_risk >= 0 else of_p - of_u) + decay * w
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            w -= rate * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        self.weights = w

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        above = (rows[:, None, :] > self.cuts[None]).reshape(len(rows), -1)
        return np.concatenate([np.ones((len(rows), 1)), above], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        return _sigmoid(self._binned(rows) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def held_out_fold(doc_id: str = "doc_id"):
    """True for the fifth of the documents, by a checksum of their ids, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000) -> DataFrame:
    """Score every whole text with a model learnt from labelled good documents and unlabelled text.

    ``labels`` holds doc_id and quality (1: good, 0: poor).  Outside the held-out fold,
    at most ``max_rows`` documents labelled good and as many of any kind, both taken by
    hash, train the model; the share of good ones among the labelled is the class
    prior.  Ids, sources and languages are no inputs.  Without a good document to
    learn from, every score is 0.5.

    Empty and null texts are scored as texts without words.  Repeated rows are scored
    each; repeated labels of one document count once.  Columns: doc_id, held_out,
    score (0 to 1), predicted (1 if score >= ``threshold``).
    """
    spark = docs.sparkSession
    counts = stored(document_counts(docs), "quality-counts").withColumn("held_out", F.coalesce(held_out_fold(), F.lit(False)))
    known = labels.where(F.col("quality").isNotNull() & ~held_out_fold()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]

    def sample(rows: DataFrame) -> np.ndarray:
        return shape(bounded_sample(rows.select("doc_id", *COUNTS), "doc_id", max_rows)[list(COUNTS)].to_numpy(np.int64))

    seen = counts.where(~F.col("held_out"))
    good = sample(seen.join(known.where("quality = 1"), "doc_id"))
    model = spark.sparkContext.broadcast(PositiveUnlabelledModel(good, sample(seen), min(prior, 0.99)) if len(good) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(i + 2).to_numpy() for i in range(len(COUNTS))], axis=1)
            scores = model.value.score(shape(values)) if model.value else np.full(len(values), 0.5)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), predicted], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return counts.select("doc_id", "held_out", *COUNTS).mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, with all their columns.

    Rows are matched by doc_id; if several rows share one, they stay if any of them does.
    A row without an id stays.
    """
    poor = score_quality(docs, labels, threshold).groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)


def document_quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality scores of the documents table, learnt from the labels table."""
    return score_quality(spark.read.parquet(table_path(location, "documents")), spark.read.parquet(table_path(location, "labels")))
