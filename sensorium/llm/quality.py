"""Text quality by naive Bayes support vectors over n-grams of word forms.

What sets junk apart is how its words are built and strung together, not which words they are: capitals throughout,
marks after every word, cells of a broken table, one word over and over. Each word is therefore written as its form
(``Xx``, ``x,``, ``X!``, ``9.9`` ...), with a note where it repeats the word before it, and a text is described by
which forms, pairs and triples of forms it holds.

The classifier scales each of these indicators by the logarithm of how much likelier it is in good texts than in bad
ones, and fits a linear hinge-loss model to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.batches import Remembered, column_of, read_documents, steps, texts_of
from sensorium.llm.labelled import fitted_rows, logistic_regression, training_rows
from sensorium.sources.tables import read_table

_BITS = 18
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_REPEATED = re.compile(r"(.)\1+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_form(word: str) -> str:
    """A word with its letters and digits written as their kind: ``x`` for lower case, ``X`` for capitals, ``Xx`` for a
    capital first, ``xX`` for other mixtures and ``9`` for digits. Of repeated marks one is kept, with a ``+``."""

    def kind(match: re.Match) -> str:
        letters = match[0]
        if letters.islower() or not letters.isupper() and letters.lower() == letters.upper():
            return "x"
        if letters.isupper():
            return "X" if len(letters) > 1 else "Xx"
        return "Xx" if letters[0].isupper() and letters[1:].islower() else "xX"

    return _DIGITS.sub("9", _LETTERS.sub(kind, _REPEATED.sub(lambda m: m[0] if m[1].isalnum() else m[1] + "+", word)))


class WordCodes(Remembered):
    """By word: its form in the upper half of a 64-bit number, and the word itself in the lower half."""

    def compute(self, word: str) -> int:
        return zlib.crc32(word_form(word).encode()) << 32 | zlib.crc32(word.encode())


def indicators(codes: WordCodes, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each text holds: their numbers, each once per text, and where each text's begin, with the end.

    Every text holds the n-gram 0, so that none is without any.
    """
    words = [text.split() for text in texts]
    sizes = np.array([len(x) for x in words])
    code = np.fromiter((x for own in words for x in map(codes.__getitem__, own)), np.uint64, sizes.sum())
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    form = code >> np.uint64(32)
    form[1:] += (code[1:] == code[:-1]).astype(np.uint64) << np.uint64(33)
    found = [np.arange(len(texts), dtype=np.uint64) << np.uint64(_BITS)]
    mixed = np.zeros(len(form), np.uint64)
    for n, odd in enumerate(_MIX):
        if len(form) <= n:
            break
        mixed = (mixed[:len(form) - n] + form[n:]) * odd
        mixed ^= mixed >> np.uint64(29)
        within = row[n:] == row[:len(row) - n]
        found.append((row[n:] << np.uint64(_BITS) | mixed >> np.uint64(64 - _BITS))[within])
    keys = np.unique(np.concatenate(found))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_BITS))
    return (keys & np.uint64((1 << _BITS) - 1)).astype(np.int64), bounds


@dataclass
class QualityModel:
    """A weight for each n-gram, and how a margin becomes a score."""

    weights: np.ndarray
    scale: np.ndarray

    def scores(self, codes: WordCodes, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1, higher for better texts."""
        found, bounds = indicators(codes, texts)
        margins = _margins(self.weights, found, bounds)
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * margins, -30, 30)))


def _margins(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[found], bounds[:-1]) / np.sqrt(np.diff(bounds))


def fit(texts: list[str], labels: list[int], cost: float = 1.0, rounds: int = 20) -> QualityModel:
    """Fit the weights on two thirds of the texts, and on the others how margins become scores.

    Without any labelled text, all get the same score. Labels that can't train a model are an error.
    """
    label = np.array(labels, float)
    if not texts:
        return QualityModel(np.zeros(1 << _BITS), np.zeros(2))
    fitted = fitted_rows(label)
    found, bounds = indicators(WordCodes(), texts)
    used = np.repeat(fitted, np.diff(bounds))
    good = np.repeat(label, np.diff(bounds))[used]
    counts = [np.bincount(found[used], good == y, 1 << _BITS) + 1 for y in (1, 0)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratio[0] = 1

    rows = [(i, found[bounds[i]:bounds[i + 1]]) for i in np.flatnonzero(fitted)]
    sides = np.where(label > 0, 1.0, -1.0)
    costs = cost * np.where(label > 0, 0.5 / label[fitted].mean(), 0.5 / (1 - label[fitted].mean()))
    values = {i: ratio[own] / np.sqrt(len(own)) for i, own in rows}
    norms = {i: float(x @ x) for i, x in values.items()}
    weights, dual = np.zeros(1 << _BITS), np.zeros(len(label))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for k in order.permutation(len(rows)):
            i, own = rows[k]
            slope = sides[i] * float(weights[own] @ values[i]) - 1
            new = min(max(dual[i] - slope / max(norms[i], 1e-12), 0.0), costs[i])
            if new != dual[i]:
                moved = max(moved, abs(new - dual[i]))
                weights[own] += (new - dual[i]) * sides[i] * values[i]
                dual[i] = new
        if moved < 1e-3 * cost:
            break
    weights *= ratio
    margins = _margins(weights, found, bounds)[~fitted]
    scale = logistic_regression(np.stack([np.ones(len(margins)), margins], axis=1), label[~fitted], penalty=1e-3)
    return QualityModel(weights, scale)


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 on) of every whole text.

    A null text counts as an empty one, which has the score of a text without words. Repeated rows are each scored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        codes = WordCodes()
        for batch in steps(batches):
            scores = sent.value.scores(codes, texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id bigint, score double, predicted int")


def fit_on(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Fit on a bounded sample of the labelled documents whose label row is ``usable``."""
    return fit(*training_rows(documents, labels, "quality", usable))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has seen two thirds of the labels; ``held_out`` marks the last third, by
    which the scores can be judged."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_on(documents, read_table(spark, folder, "labels"), ~held_out)
    return with_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
