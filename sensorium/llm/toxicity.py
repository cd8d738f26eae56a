"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

A document is a chain of words, each toxic or not. The field scores a word by its own form and its beginnings, and a
pair of neighbours by their states; the forward-backward algorithm turns that into each word's probability of being
toxic. How many toxic words a document is expected to hold, and how sure the surest is, make its score.

Labels exist for documents only. Words are labelled from them: a word form or word beginning that occurs in far more
toxic documents than chance allows marks its words as toxic, in toxic documents alone.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.batches import Remembered, column_of, read_documents, steps, texts_of
from sensorium.llm.labelled import fitted_rows, logistic_regression, training_rows
from sensorium.sources.tables import read_table

_BUCKETS = 1 << 18
_BEGINNINGS = (4, 5, 6, 7)
_MARKS = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()) + "«»„“”‘’¿¡…–—"
_WORD = re.compile(r"\S+")
_LANES = 64
_WORDS_AT_ONCE = 1 << 17


def word_features(word: str) -> list[int]:
    """Buckets of the word's form and beginnings, without case and outer punctuation."""
    form = word.strip(_MARKS).lower()
    parts = ["=" + form, *(form[:n] if len(form) >= n else "" for n in _BEGINNINGS)]
    return [zlib.crc32(part.encode()) % (_BUCKETS - 1) + 1 if part else 0 for part in parts]


def _through(state: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Row vectors times two-by-two matrices, scaled to sum 1. Both hold their entries along the first axis."""
    clean = state[0] * step[0] + state[1] * step[2]
    toxic = state[0] * step[1] + state[1] * step[3]
    total = clean + toxic
    return np.stack([clean / total, toxic / total])


def _messages(chain: np.ndarray) -> np.ndarray:
    """The state after each of many matrices in a row, from an even start: shape (4, n) to (2, n).

    The chain is cut into pieces that are worked on side by side. The product of each piece says how it carries any
    state through, so the same function on the products gives the state at the start of each piece.
    """
    n = chain.shape[1]
    pieces = -(-n // _LANES)
    padded = np.zeros((4, pieces * _LANES))
    padded[[0, 3], n:] = 1
    padded[:, :n] = chain
    side = np.ascontiguousarray(padded.reshape(4, pieces, _LANES).transpose(2, 0, 1))
    state = np.full((2, pieces), 0.5)
    if pieces > 1:
        product = side[0]
        for step in side[1:]:
            a, b, c, d = product
            product = np.stack([a * step[0] + b * step[2], a * step[1] + b * step[3],
                                c * step[0] + d * step[2], c * step[1] + d * step[3]])
            product /= product.sum(axis=0)
        state[:, 1:] = _messages(product)[:, :-1]
    out = np.empty((_LANES, 2, pieces))
    for i, step in enumerate(side):
        out[i] = state = _through(state, step)
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(scores: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected share of each pair of states, summed over neighbours.

    ``scores`` are log odds of the words in order, ``starts`` the places of first words, ``links`` the log weights of
    the state pairs clean-clean, clean-toxic, toxic-clean and toxic-toxic. A first word forgets what comes before it.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    pair = np.exp(links)
    chain = np.stack([np.full(len(odds), pair[0]), pair[1] * odds, np.full(len(odds), pair[2]), pair[3] * odds])
    chain[0, starts] = chain[2, starts] = 1
    chain[1, starts] = chain[3, starts] = odds[starts]
    forward = _messages(chain)
    backward = np.full((2, len(odds)), 0.5)
    backward[:, :-1] = _messages(chain[[0, 2, 1, 3], :0:-1])[:, ::-1]
    joint = forward * backward
    toxic = joint[1] / joint.sum(axis=0)
    inner = np.ones(len(odds), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = chain[:, at] * np.repeat(forward[:, at - 1], 2, axis=0) * np.tile(backward[:, at], (2, 1))
    return toxic, (pairs / pairs.sum(axis=0)).sum(axis=1)


def marginals_by_document(scores: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same, for some documents at a time, so that only the result grows with their number."""
    toxic, pairs = np.empty(len(scores)), np.zeros(4)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, starts[-1] + 1, _WORDS_AT_ONCE)))
    for i, j in zip(cuts, [*cuts[1:], len(starts)]):
        begin, end = starts[i], starts[j] if j < len(starts) else len(scores)
        toxic[begin:end], own = marginals(scores[begin:end], starts[i:j] - begin, links)
        pairs += own
    return toxic, pairs


@dataclass
class ToxicityModel:
    """Weights of the word features, of state pairs, and of the document's summary."""

    weights: np.ndarray
    links: np.ndarray
    summary: np.ndarray

    def document_scores(self, toxic: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of the documents whose words begin at ``starts``."""
        return 1 / (1 + np.exp(-_summaries(toxic, starts) @ self.summary))


def _summaries(toxic: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per document: 1, the expected number of toxic words and their share, on a log scale, and the surest word."""
    expected = np.add.reduceat(toxic, starts)
    size = np.diff(np.append(starts, len(toxic)))
    return np.stack([np.ones(len(starts)), np.log1p(expected), np.log1p(100 * expected / size),
                     np.maximum.reduceat(toxic, starts)], axis=1)


def _evidence(features: np.ndarray, word: np.ndarray, document: np.ndarray, label: np.ndarray,
              base: float) -> np.ndarray:
    """Features that mark toxic words: seen in more toxic documents than a chance of one in many thousands allows,
    and there at least four times as often as elsewhere. ``base`` is the share of toxic documents."""
    seen_in, seen_word = np.divmod(np.unique(document * len(features) + word), len(features))
    toxic, total = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    for kind in features.T:
        where, feature = np.divmod(np.unique(seen_in * _BUCKETS + kind[seen_word]), _BUCKETS)
        toxic += np.bincount(feature, label[where], _BUCKETS)
        total += np.bincount(feature, minlength=_BUCKETS)
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.clip(toxic / total, 1e-9, 1)
        surprise = 2 * total * (share * np.log(share / base)
                                + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - base)), 0))
    often = share / base > np.minimum(4, 0.5 / base + 0.5)
    marks = often & (surprise > 16)
    marks[0] = False
    return marks


def fit(texts: list[str], labels: list[int], rounds: int = 40) -> ToxicityModel:
    """Fit the field on two thirds of the documents and the document score on the others.

    Without any labelled text, or without any word that marks toxic ones, no text is judged toxic: all get the share of
    toxic ones, below a half. Labels that can't train a model are an error.
    """
    label = np.array(labels, float)
    known: dict[str, int] = {}
    words = [np.array([known.setdefault(x, len(known)) for x in text.split() or [""]]) for text in texts]
    starts = np.cumsum([0, *map(len, words)])
    word = np.concatenate([*words, np.empty(0, np.int64)]).astype(np.int64)
    width = len(_BEGINNINGS) + 1
    features = np.fromiter(chain.from_iterable(map(word_features, known)), np.int64, len(known) * width)
    features = features.reshape(-1, width)
    document = np.repeat(np.arange(len(texts)), np.diff(starts))
    weights, links = np.zeros(_BUCKETS), np.zeros(4)
    share = np.clip(label.mean() if len(label) else 0, 1e-3, 0.49)
    constant = ToxicityModel(weights, links, np.array([np.log(share / (1 - share)), 0, 0, 0]))
    if not texts:
        return constant
    fitted = fitted_rows(label)
    inside = fitted[document]
    marks = _evidence(features, word[inside], document[inside], label, label[fitted].mean())
    marked = marks[features].any(axis=1)
    if not marked.any():
        return constant

    chosen = word[inside]
    sizes = np.diff(starts)[fitted]
    first = np.cumsum(sizes) - sizes
    truth = marked[chosen] & (label[document[inside]] == 1)
    inner = np.ones(len(chosen), bool)
    inner[first] = False
    states = (2 * truth[:-1] + truth[1:])[inner[1:]]
    observed = np.bincount(states, minlength=4)
    wanted = np.bincount(chosen, truth, len(features))
    slope, slope_links = np.full(_BUCKETS, 1e-8), np.full(4, 1e-8)
    bias = np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))
    weights[0], links[:] = 0, 0
    for _ in range(rounds):
        scores = bias + weights[features].sum(axis=1)
        toxic, pairs = marginals_by_document(scores[chosen], first, links)
        by_word = wanted - np.bincount(chosen, toxic, len(features))
        gradient = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), _BUCKETS) - 0.1 * weights
        gradient[0] = 0
        slope += gradient ** 2
        weights += gradient / np.sqrt(slope)
        change = observed - pairs - 0.1 * links
        slope_links += change ** 2
        links += 0.5 * change / np.sqrt(slope_links)
    weights[0] = bias
    model = ToxicityModel(weights, links, np.zeros(4))
    toxic, _ = marginals_by_document(model_scores(model, features)[word], starts[:-1], links)
    model.summary = logistic_regression(_summaries(toxic, starts[:-1])[~fitted], label[~fitted])
    return model


def model_scores(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    """Log odds of words with these features: the general odds, and the weight of each feature that they have."""
    return model.weights[0] + np.where(features > 0, model.weights[features], 0).sum(axis=-1)


class WordScores(Remembered):
    """Log odds by word."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights.tolist()

    def compute(self, word: str) -> float:
        return self.weights[0] + sum(self.weights[i] for i in word_features(word) if i)


def score_texts(model: ToxicityModel, known: WordScores, texts: list[str]) -> tuple[np.ndarray, list[str]]:
    """Each text's score, and where its toxic words stand if it is toxic, as ``start:end`` joined by commas."""
    words = [text.split() or [""] for text in texts]
    starts = np.cumsum([0, *map(len, words)])
    scores = np.fromiter((x for own in words for x in map(known.__getitem__, own)), float, starts[-1])
    toxic, _ = marginals_by_document(scores, starts[:-1], model.links)
    result = model.document_scores(toxic, starts[:-1])
    spans = []
    for text, score, start, end in zip(texts, result, starts, starts[1:]):
        offending = set(np.flatnonzero(toxic[start:end] >= 0.5)) if score >= 0.5 else ()
        spans.append(",".join(f"{m.start()}:{m.end()}" for i, m in enumerate(_WORD.finditer(text)) if i in offending)
                     if offending else "")
    return result, spans


def fit_on(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents whose label row is ``usable``."""
    return fit(*training_rows(documents, labels, "toxic", usable))


def _scorer(documents: DataFrame, model: ToxicityModel):
    """A function that scores the texts of a batch on an executor."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def scorer():
        known = WordScores(sent.value)
        return lambda batch: score_texts(sent.value, known, texts_of(batch))

    return scorer


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``toxic_spans`` of every whole text.

    Spans are given for toxic documents, as ``start:end`` in characters, the end exclusive. A null text counts as an
    empty one, which is scored like a text without any toxic word. Repeated rows are each scored.
    """
    scorer = _scorer(documents, model)

    def work(batches):
        score = scorer()
        for batch in steps(batches):
            scores, spans = score(batch)
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array(spans, pa.string())], ["doc_id", "score", "predicted", "toxic_spans"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id bigint, score double, predicted int, toxic_spans string")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    scorer = _scorer(documents, model)

    def work(batches):
        score = scorer()
        for batch in steps(batches):
            yield batch.filter(pa.array(score(batch)[0] < 0.5))

    return documents.mapInArrow(work, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has seen four fifths of the labels; ``held_out`` marks the other fifth,
    by which the scores can be judged."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_on(documents, read_table(spark, folder, "labels"), ~held_out)
    return with_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted",
                                                  "toxic_spans")
