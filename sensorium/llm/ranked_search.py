"""Ranked search for the documents that share the most telling terms with each of many texts.

Documents are searched in segments. A segment has a posting list for each term that is asked for: the documents that
hold it, in order of their ids, with the term's impact on their scores. A sparse table over the lists gives the greatest
impact within any range of documents at once, and the sum of these over a query's terms bounds every score in the range.
The range with the highest bound is split at its document of greatest impact, which is scored, until no bound is left
that could change the result. So only documents near the top are scored, and none that belongs there is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sensorium.llm.batches import column_of, read_documents, steps
from sensorium.session import scratch_path
from sensorium.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as lower case.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Text of the queries that are searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Postings of a segment, which bound its memory. A single document may exceed them.
SEGMENT_POSTINGS = 1 << 19
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1
#: Ranges that are split at the same time.
_SPLITS = 128


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return text.translate(_TERMS).split()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in column_of(batch, "text").cast(pa.binary()).to_pylist()]


def term_counts(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (all terms) and, of the given terms that a document holds, their numbers ``terms`` and
    ``counts``."""
    known = documents.sparkSession.sparkContext.broadcast(terms)

    def work(batches):
        number, width = known.value.get, len(known.value) + 1
        for batch in steps(batches):
            sizes, words = [], []
            for text in _texts(batch):
                own = terms_of(text)
                sizes.append(len(own))
                words += own
            found = np.fromiter(map(number, words, repeat(-1)), np.int64, len(words))
            row = np.repeat(np.arange(len(sizes)), sizes)
            held, counts = np.unique((row * width + found)[found >= 0], return_counts=True)
            ends = np.searchsorted(held, np.arange(len(sizes) + 1) * width).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (held % width, counts)]
            yield pa.RecordBatch.from_arrays([column_of(batch, "doc_id"), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id bigint, size bigint, terms array<int>, counts array<int>")


class Segment:
    """Posting lists of some documents. Places are positions in the ascending order of their ids."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, place: np.ndarray, impact: np.ndarray):
        order = np.lexsort((place, term))
        self.ids, self.keys = ids, (term * len(ids) + place)[order]
        longest = int(np.bincount(term).max(initial=1))
        self.peaks = np.zeros((longest.bit_length(), len(order) + 1), np.int64)
        # The place is stored in reverse, so the first of several greatest impacts is found.
        self.peaks[0, :-1] = (impact << _PLACE_BITS | _PLACES - place)[order]
        for level in range(1, len(self.peaks)):
            half, below = 1 << (level - 1), self.peaks[level - 1]
            self.peaks[level, :-half] = np.maximum(below[:-half], below[half:])
        self.flat = self.peaks.ravel()

    def greatest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest entry of each range of postings, 0 for an empty one."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1].astype(np.int64) - 1
        row = level * self.peaks.shape[1]
        return np.where(size > 0, np.maximum(self.flat[row + begin], self.flat[row + end - (1 << level)]), 0)

    def search(self, terms: np.ndarray, keep: int, score: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Better the ``keep`` best ``score`` and ids ``found`` so far, best first, by this segment's documents."""
        base = terms * len(self.ids)
        first = np.array([0])
        begin, end = (np.searchsorted(self.keys, base + x)[None, :] for x in (0, len(self.ids)))
        peaks = self.greatest(begin, end)
        bound, split = (peaks >> _PLACE_BITS).sum(axis=1), _PLACES - (peaks[np.arange(1), peaks.argmax(axis=1)] & _PLACES)
        while True:
            useful = bound > 0
            if len(score) == keep:
                useful &= (bound > score[-1]) | ((bound == score[-1]) & (self.ids[first] < found[-1]))
            at = np.flatnonzero(useful)
            if not len(at):
                return score, found
            order = at[np.lexsort((first[at], -bound[at]))]
            now, later = order[:_SPLITS], order[_SPLITS:]
            place = base + split[now, None]
            cut = np.searchsorted(self.keys, place)
            held = (cut < end[now]) & (self.keys[np.minimum(cut, len(self.keys) - 1)] == place)
            own = np.where(held, self.peaks[0, cut] >> _PLACE_BITS, 0).sum(axis=1)
            score, found = np.concatenate([score, own]), np.concatenate([found, self.ids[split[now]]])
            best = np.lexsort((found, -score))[:keep]
            score, found = score[best], found[best]
            starts = np.concatenate([begin[now], cut + held])
            ends = np.concatenate([cut, end[now]])
            peaks = self.greatest(starts, ends)
            middle = _PLACES - (peaks[np.arange(len(peaks)), peaks.argmax(axis=1)] & _PLACES)
            begin, end = np.concatenate([begin[later], starts]), np.concatenate([end[later], ends])
            bound = np.concatenate([bound[later], (peaks >> _PLACE_BITS).sum(axis=1)])
            first = np.concatenate([first[later], first[now], np.minimum(split[now] + 1, len(self.ids) - 1)])
            split = np.concatenate([split[later], middle])


def term_weight(documents: int, holding: int) -> int:
    """How telling a term is that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _segments(batches, weights: np.ndarray, documents: int, terms: int) -> Iterator[Segment]:
    """Segments of about ``SEGMENT_POSTINGS`` postings of the documents in ``batches``."""

    def segment(waiting):
        table = pa.Table.from_batches(waiting).combine_chunks().sort_by("doc_id")
        lists = table["terms"].combine_chunks()
        held = np.diff(lists.offsets.to_numpy())
        place = np.repeat(np.arange(len(held)), held)
        term, count = (table[x].combine_chunks().flatten().to_numpy().astype(np.int64) for x in ("terms", "counts"))
        length = 50 + (50 * table["size"].to_numpy() * documents) // terms
        impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length[place]))
        return Segment(table["doc_id"].to_numpy(), term, place, impact)

    waiting, size = [], 0
    for batch in batches:
        batch = batch.filter(pc.and_(column_of(batch, "doc_id").is_valid(),
                                             pc.greater(pc.list_value_length(column_of(batch, "terms")), 0)))
        ends = np.cumsum(pc.list_value_length(column_of(batch, "terms")).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SEGMENT_POSTINGS - size, side="right")))
            waiting.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - before)
            start = stop
            if size >= SEGMENT_POSTINGS or start < batch.num_rows:
                yield segment(waiting)
                waiting, size = [], 0
    if waiting:
        yield segment(waiting)


def _query_slices(queries: DataFrame) -> Iterator[list[tuple]]:
    """The distinct queries that have a text, in lists of about ``QUERY_BYTES`` of text."""
    chosen = queries.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / QUERY_BYTES))
    for i in range(slices):
        yield [tuple(row) for row in
               chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).orderBy("item_id", "text").collect()]


def ranked_documents(documents: DataFrame, queries: DataFrame, keep: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``keep`` best documents for each text in ``queries``.

    A document's score sums over the query's distinct terms how telling each is and how often it occurs, with less
    weight in longer documents. Equal scores are ranked by ``doc_id``; documents that share no telling term are left out.
    Null texts have no terms. Repeated documents are each ranked; those without an id count in the statistics only.
    Equal queries count once, and different texts under one ``item_id`` are each ranked. Many queries are searched for in
    slices of bounded size, one pass over the documents for each.
    """
    spark = documents.sparkSession
    kind = queries.schema["item_id"].dataType
    schema = f"item int, item_id {kind.simpleString()}, doc_id bigint, score bigint"
    results = []
    for items in _query_slices(queries):
        own_terms = [sorted(set(terms_of(text.encode()))) for _, text in items]
        number = {term: i for i, term in enumerate(sorted(set().union(*own_terms)))}
        stored = scratch_path(spark, "term-counts")
        term_counts(documents, number).write.parquet(stored)
        counted = spark.read.parquet(stored)
        filled, total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        weights = np.zeros(len(number), np.int64)
        for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = term_weight(filled, holding)
        asked = [np.array([number[term] for term in own], np.int64) for own in own_terms]
        asked = [terms[weights[terms] > 0] for terms in asked]
        sent = spark.sparkContext.broadcast((weights, asked, [item for item, _ in items]))

        def work(batches, sent=sent, filled=filled, total=total):
            weights, asked, names = sent.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
            for segment in _segments(batches, weights, filled, total):
                best = [segment.search(terms, keep, *own) if len(terms) else own for terms, own in zip(asked, best)]
            item = np.repeat(np.arange(len(best), dtype=np.int32), [len(score) for score, _ in best])
            if len(item):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), pa.array(names, to_arrow_type(kind)).take(pa.array(item)),
                     pa.array(np.concatenate([found for _, found in best])),
                     pa.array(np.concatenate([score for score, _ in best]))], ["item", "item_id", "doc_id", "score"])

        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        results.append(counted.mapInArrow(work, schema).withColumn("rank", F.row_number().over(order))
                       .where(F.col("rank") <= keep).select("item_id", "rank", "doc_id", "score"))
    ranked = results[0]
    for other in results[1:]:
        ranked = ranked.unionByName(other)
    return ranked


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of the corpus that fit each benchmark item best."""
    return ranked_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
