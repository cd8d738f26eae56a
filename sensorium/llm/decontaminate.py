"""Finding benchmark items inside training documents by MinHash containment search.

An item is leaked when a document holds at least four fifths of its five-word shingles. Whole-document MinHash can't
see that: an item of 30 shingles is lost in a document of 20,000. So sizes are matched first:

* items are partitioned by size, each partition holding those of up to ``u`` shingles and more than half of that;
* for each partition, documents are cut into windows of ``2u`` shingles that start every ``u``, so that a passage of
  up to ``u`` shingles lies whole in one window, and makes up a quarter of it or more;
* window signatures are minima of the signatures of smaller blocks, so all partitions share one pass over the text.

With that, the Jaccard similarity of a leaked item and its window is at least 0.19, and one of 64 independent minima
agrees in all but about one of 700,000 cases. Every pair of document and item found so is then verified by counting
the item's shingles in the document exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sensorium.llm.batches import column_of, read_documents, steps, texts_of
from sensorium.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 64
#: Bytes of item texts that are searched for in one pass over the documents.
ITEM_BYTES = 4 << 20
#: Blocks whose minima are taken together, so that they stay in the processor's cache.
_BLOCKS_AT_ONCE = 2048

#: ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: So do punctuation, symbols, spaces and control characters beyond ASCII.
_SEPARATORS = regex.compile(r"[[\p{P}\p{S}\p{Z}\p{Cc}]--[\x00-\x7f]]+", regex.VERSION1)
_ORDER = np.random.default_rng(4).integers(0, 1 << 64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_MINIMA = np.random.default_rng(5).integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def _words(text: str) -> list[bytes]:
    """The words of a text. Case is folded and not lowered, as capitals spell some small letters with two."""
    text = text.casefold()
    if not text.isascii():
        text = _SEPARATORS.sub(" ", text)
    return text.encode().translate(_WORD_BYTES).split()


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts in order, and the place where each text's begin, with the end."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        own = _words(text)
        counts.append(len(own))
        words += own
    count = np.array(counts, np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(count - SHINGLE_WORDS + 1, 0))])
    if not bounds[-1]:
        return np.empty(0, np.uint64), bounds
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    last = len(words) - SHINGLE_WORDS + 1
    mixed = sum(hashed[i:last + i] * _ORDER[i] for i in range(SHINGLE_WORDS))
    mixed ^= mixed >> np.uint64(31)
    whole = np.repeat(np.cumsum(count), count)[:last] >= np.arange(last) + SHINGLE_WORDS
    return mixed[whole], bounds


class ItemIndex:
    """Benchmark items by size and minima of their shingles' hashes."""

    def __init__(self, ids: list, texts: list[str]):
        hashes, bounds = shingle_hashes(texts)
        self.ids, self.shingles = [], []
        for i, start, end in zip(ids, bounds, bounds[1:]):
            if end > start:
                self.ids.append(i)
                self.shingles.append(np.unique(hashes[start:end]))
        widths: dict[int, list[int]] = {}
        for item, own in enumerate(self.shingles):
            widths.setdefault(1 << (len(own) - 1).bit_length(), []).append(item)
        self.tables = {width: self._table(items) for width, items in sorted(widths.items())}

    def _table(self, items: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items' minima under all hash functions in order, the item of each, and a filter by their last bits."""
        minima = np.array([[(self.shingles[i].astype(np.uint32) * odd).min() for i in items] for odd in _MINIMA])
        keyed = (minima | np.arange(HASHES, dtype=np.uint64)[:, None] << np.uint64(32)).ravel()
        order = np.argsort(keyed)
        known = np.zeros(1 << (16 * len(keyed)).bit_length(), bool)
        known[minima & (len(known) - 1)] = True
        return keyed[order], np.tile(items, HASHES)[order], known

    def search(self, texts: list[str]) -> list[tuple[int, int, int]]:
        """Position of the text, number of the item, and how many of the item's shingles the text holds, for leaks."""
        hashes, bounds = shingle_hashes(texts)
        if not self.tables or not len(hashes):
            return []
        found = []
        for row, item in sorted(self._candidates(hashes, bounds)):
            own = self.shingles[item]
            shared = int(np.isin(own, hashes[bounds[row]:bounds[row + 1]]).sum())
            if shared >= CONTAINMENT * len(own):
                found.append((row, item, shared))
        return found

    def _candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        width = min(self.tables)
        filled = np.flatnonzero(np.diff(bounds))
        blocks = -(-np.diff(bounds)[filled] // width)
        row = np.repeat(filled, blocks)
        place = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        inside = np.minimum(bounds[row] + place * width + np.arange(width)[:, None], bounds[row + 1] - 1)
        shingles = hashes.astype(np.uint32)[inside]
        minima = np.empty((HASHES, len(row)), np.uint32)
        for at in range(0, len(row), _BLOCKS_AT_ONCE):
            some = np.ascontiguousarray(shingles[:, at:at + _BLOCKS_AT_ONCE])
            for own, odd in zip(minima, _MINIMA):
                np.minimum.reduce(some * odd, axis=0, out=own[at:at + _BLOCKS_AT_ONCE])
        pairs: set[tuple[int, int]] = set()
        while True:
            if width in self.tables:
                values, items, known = self.tables[width]
                windows = minima.copy()
                inner = np.flatnonzero(row[1:] == row[:-1])
                windows[:, inner] = np.minimum(minima[:, inner], minima[:, inner + 1])
                function, window = np.nonzero(known[windows & (len(known) - 1)])
                keyed = windows[function, window] | function.astype(np.uint64) << np.uint64(32)
                first, end = (np.searchsorted(values, keyed, side) for side in ("left", "right"))
                for at in np.flatnonzero(first < end):
                    pairs.update((int(row[window[at]]), int(item)) for item in items[first[at]:end[at]])
            if width >= max(self.tables):
                return pairs
            even = np.flatnonzero(place % 2 == 0)
            minima, row, place, width = np.minimum.reduceat(minima, even, axis=1), row[even], place[even] // 2, width * 2


def _indexes(benchmark: DataFrame):
    """Broadcast indexes that together hold all items, each of about ``ITEM_BYTES`` of text."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / ITEM_BYTES))
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows]))


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment`` of every leak.

    Words are compared without case and punctuation. Documents and items with fewer than five words have no shingle
    and so no leak, null texts included. Repeated rows of either table yield their leaks again. An empty benchmark
    finds nothing. A large benchmark is searched in slices of bounded size, one pass over the documents for each.
    """
    chosen = documents.select("doc_id", "text")
    kind = benchmark.schema["item_id"].dataType
    id_type = to_arrow_type(kind)

    def finder(index):
        def work(batches):
            for batch in steps(batches):
                found = index.value.search(texts_of(batch))
                items, shared = [x[1] for x in found], [x[2] for x in found]
                sizes = [len(index.value.shingles[i]) for i in items]
                yield pa.RecordBatch.from_arrays(
                    [column_of(batch, "doc_id").take(pa.array([x[0] for x in found], pa.int64())),
                     pa.array([index.value.ids[i] for i in items], id_type),
                     pa.array(sizes, pa.int64()), pa.array(shared, pa.int64()),
                     pa.array([a / b for a, b in zip(shared, sizes)], pa.float64())],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"])
        return work

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {kind.simpleString()}, "
              "item_shingles bigint, shared_shingles bigint, containment double")
    parts = [chosen.mapInArrow(finder(index), schema) for index in _indexes(benchmark)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any leaked item, with all their columns."""

    def keeper(index):
        def work(batches):
            for batch in steps(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in index.value.search(texts_of(batch))]] = False
                yield batch.filter(pa.array(keep))
        return work

    for index in _indexes(benchmark):
        documents = documents.mapInArrow(keeper(index), documents.schema)
    return documents


def leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    return leaked_items(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
