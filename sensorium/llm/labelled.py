"""Bounded samples of labelled documents, and turning features into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most, taken by a hash of their ids.
TRAINING_DOCUMENTS = 4000
#: Bytes of text that a model is fitted on at most. Documents are taken in the order of the sample while they fit, so
#: long ones take part too. All texts are scored whole.
TRAINING_BYTES = 64 << 20


def training_rows(documents: DataFrame, labels: DataFrame, label: str,
                  usable: Column | None = None) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``TRAINING_DOCUMENTS`` documents, of those whose label row is ``usable``.

    They are chosen by a hash of ``doc_id`` among the labelled documents that exist, so they are a random sample and the
    same each time. Together they hold at most ``TRAINING_BYTES``; a document that would exceed them is left out. Labels
    other than 0 and 1 don't count, nor do labels and documents without an id; of repeated labels the highest counts.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = chosen.groupBy("doc_id").agg(F.max(label).alias("_label"))
    sizes = documents.where(F.col("text").isNotNull()).select("doc_id", F.octet_length("text").alias("_bytes"))
    known = (sizes.where(F.col("_bytes") <= TRAINING_BYTES).join(chosen, "doc_id")
             .groupBy("doc_id", "_label").agg(F.sum("_bytes").alias("_bytes"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).collect())
    sample, total = [], 0
    for own, value, size in known:
        if total + size <= TRAINING_BYTES:
            sample.append((own, value))
            total += size
    spark = documents.sparkSession
    taken = spark.createDataFrame(sample, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, _label int")
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = sorted(texts.join(F.broadcast(taken), "doc_id").select("doc_id", "text", "_label").collect())
    return [row[1] for row in rows], [row[2] for row in rows]


def fitted_rows(label: np.ndarray) -> np.ndarray:
    """Marks two thirds of the rows of each label, 0 and 1, for the fit; the others show how sure its result is.

    Too few rows of one label can't train a model, which is an error: without one, all texts would be judged alike.
    """
    fitted = np.zeros(len(label), bool)
    for value in (0, 1):
        own = np.flatnonzero(label == value)
        if len(own) < 3:
            raise ValueError(f"labels can't train a model: {len(own)} labelled documents have the label {value}, "
                             "of each label there must be 3")
        fitted[own[np.arange(len(own)) % 3 > 0]] = True
    return fitted


def logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first column's has almost no penalty."""
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
