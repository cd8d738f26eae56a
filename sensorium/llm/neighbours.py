"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised with a codebook of its own. Two codebooks of ``n`` centroids so make ``n * n``
cells, each fitting its vectors closely. A query visits the cells in order of the summed distances of its halves to
their centroids, taken from a heap, until it has passed a certain share of all vectors; those are ranked by their exact
distance.

How large that share must be depends on the data, so it is measured: for a sample of vectors the true neighbours are
known, and the share is set so that ``RECALL`` of them lie in the cells visited. A larger collection needs a smaller
share, so a sample errs on the safe side.

The sample also bounds the search: a query's neighbours are no farther than those it has in the sample. Cells pass on
only vectors within a distance at which the sample alone has twice as many, so what a query gathers doesn't grow with the
cells it visits. All neighbours come from cells; a query that still lacks some visits every cell.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.batches import column_of
from sensorium.session import configure, shared_root
from sensorium.sources.tables import read_table

#: Vectors that the codebooks and the share are fitted on at most, taken by a hash of their ids.
SAMPLE = 16_384
RECALL = 0.97
#: Vectors of a cell that are compared in one piece, and queries they are compared with at once.
PIECE = 4096
_CELL_VECTORS = 64
_MOST_CENTROIDS = 256


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, up to rounding."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


def _centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means. One that loses all its vectors stays where it was."""
    centroids = vectors[np.random.default_rng(3).choice(len(vectors), count, replace=False)]
    for _ in range(rounds):
        nearest = _squares(vectors, centroids).argmin(axis=1)
        size = np.bincount(nearest, minlength=count)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, vectors)
        centroids = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Two codebooks, the number of vectors in each cell, and the share of vectors that a search passes."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, total: int, k: int):
        self.sample_ids, self.sample = ids, sample
        self.half = sample.shape[1] // 2
        count = int(np.clip(np.sqrt(total / _CELL_VECTORS), 1, min(_MOST_CENTROIDS, len(sample))))
        self.books = [_centroids(part, count) for part in self._halves(sample)]
        self.sizes = np.bincount(self.cells(sample), minlength=count ** 2)
        self.share = 1.0
        self.share = self._share(sample, k)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (_squares(part, book).argmin(axis=1) for part, book in zip(self._halves(vectors), self.books))
        return first * len(self.books[1]) + second

    def _share(self, sample: np.ndarray, k: int) -> float:
        """The share of the sample to pass until ``RECALL`` of the true neighbours are found."""
        queries = sample[:256]
        away = _squares(queries, sample)
        away[np.arange(len(queries)), np.arange(len(queries))] = np.inf
        near = self.cells(sample)[np.argsort(away, axis=1)[:, :k]]
        passed = np.empty(near.shape)
        for row, own, query in zip(passed, near, queries):
            cells = self.visit(query)
            place = np.empty(len(self.sizes), np.int64)
            place[cells] = np.cumsum(self.sizes[cells])
            row[:] = place[own]
        return float(np.quantile(passed, RECALL)) / len(sample)

    def visit(self, query: np.ndarray, least: int = 0) -> list[int]:
        """Cells with vectors, by the summed distance of their centroids, until enough vectors are passed."""
        first, second = (_squares(part[None], book)[0]
                         for part, book in zip((query[:self.half], query[self.half:]), self.books))
        near, far = np.argsort(first), np.argsort(second)
        first, second = first[near].tolist(), second[far].tolist()
        near, far = (near * len(second)).tolist(), far.tolist()
        wanted = max(least, self.share * self.sizes.sum())
        heap, cells, passed = [(first[0] + second[0], 0, 0)], [], 0
        while heap and passed < wanted:
            _, i, j = heappop(heap)
            cell = near[i] + far[j]
            if self.sizes[cell]:
                cells.append(cell)
                passed += self.sizes[cell]
            if j + 1 < len(far):
                heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if not j and i + 1 < len(near):
                heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        return cells


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    lists = column_of(batch, name)
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
          within: np.ndarray | float = np.inf) -> tuple[np.ndarray, ...]:
    """For each query the ``k`` nearest vectors ``within`` its distance: rows of queries, ids and exact distances.

    The fast formula for distances only sets aside those that are too far for certain.
    """
    rough = _squares(queries, vectors)
    limit = np.partition(rough, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
    slack = 1e-9 * ((queries ** 2).sum(axis=1) + (vectors ** 2).sum(axis=1).max())
    row, column = np.nonzero(rough <= (limit + slack)[:, None])
    exact = np.sqrt(((queries[row] - vectors[column]) ** 2).sum(axis=1))
    near = exact <= np.broadcast_to(within, len(queries))[row]
    row, column, exact = row[near], column[near], exact[near]
    order = np.lexsort((ids[column], exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], ids[column[place < k]], exact[place < k]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Left out are rows without an id, null vectors, those of zeros only or with a null or non-finite component, and
    those whose length isn't the commonest in the table (of equally common ones, the greatest).
    """
    fine = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fine)
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size("embedding") == (length["n"] if length else 0))


def nearest_neighbours(vectors: DataFrame, wanted: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest vectors found.

    Queries are the vectors whose row is ``wanted``; their own row is no candidate. Ties go to the smaller ``vec_id``.
    With ``k`` candidates or fewer, all are returned. Of equal vectors only the ``k + 1`` smallest ids can be among
    anyone's nearest, so only those enter the index, and equal queries are searched for once. Repeated rows count once.
    """
    usable = usable_vectors(vectors).checkpoint()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
               .drop("copy").checkpoint())
    total = entries.count()
    result = "query_id bigint, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    index = MultiIndex(np.array([row["vec_id"] for row in sample]), np.array([row["embedding"] for row in sample]), total, k)
    context = vectors.sparkSession.sparkContext
    sent = context.broadcast(index)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(sent.value.cells(_matrix(batch, "embedding")), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["vec_id", "embedding", "cell"])

    placed = entries.mapInArrow(assign, "vec_id bigint, embedding array<double>, cell bigint").checkpoint()
    sizes = np.zeros(len(index.sizes), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row[0]] = row[1]
    index.sizes = sizes
    sized = context.broadcast(index)

    asked = (usable.where(wanted).groupBy("embedding").agg(F.min("vec_id").alias("asked_id"))
             .select("asked_id", "embedding").checkpoint())
    crowds = -(-asked.count() // PIECE) or 1

    def seeds(batches):
        for batch in batches:
            for i, query in enumerate(_matrix(batch, "embedding")):
                _, _, exact = _best(query[None], sized.value.sample, sized.value.sample_ids, 2 * (k + 1))
                # A sample with too few vectors bounds nothing.
                within = exact[-1] if len(exact) == 2 * (k + 1) else np.inf
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([within]), pa.array([10 * (k + 1)])],
                                                 ["asked_id", "embedding", "within", "least"])

    query_row = "asked_id bigint, embedding array<double>, within double"
    bounded = asked.mapInArrow(seeds, f"{query_row}, least bigint").checkpoint()

    def visits(batches):
        for batch in batches:
            ids, queries = column_of(batch, "asked_id").to_numpy(), _matrix(batch, "embedding")
            least = column_of(batch, "least").to_numpy()
            for i, query in enumerate(queries):
                cells = np.array(sized.value.visit(query, least[i]))
                pieces = -(-sized.value.sizes[cells] // PIECE)
                cell = np.repeat(cells, pieces)
                piece = np.arange(len(cell)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                row = pa.array(np.full(len(cell), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(piece), pa.array(np.full(len(cell), ids[i] % crowds)),
                     *(column_of(batch, name).take(row) for name in ("asked_id", "embedding", "within"))],
                    ["cell", "piece", "crowd", "asked_id", "embedding", "within"])

    def deal(batches):
        for batch in batches:
            cells = column_of(batch, "cell").to_numpy()
            spread = column_of(batch, "vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            piece = (spread >> np.uint64(33)).astype(np.int64) % np.maximum(-(-sized.value.sizes[cells] // PIECE), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(piece)], ["vec_id", "embedding", "cell", "piece"])

    stored = placed.mapInArrow(deal, "vec_id bigint, embedding array<double>, cell bigint, piece bigint")
    stored = stored.withColumn("crowd", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(crowds - 1).cast("bigint"))))

    def compare(key, queries, candidates):
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        row, ids, exact = _best(np.stack(queries["embedding"]), np.stack(candidates["embedding"]),
                                candidates["vec_id"].to_numpy(), k + 1, queries["within"].to_numpy())
        return pd.DataFrame({"query_id": queries["asked_id"].to_numpy()[row], "vec_id": ids, "score": exact})

    keys = ["cell", "piece", "crowd"]

    def searched(queries: DataFrame) -> DataFrame:
        visiting = queries.mapInArrow(visits, f"cell bigint, piece bigint, crowd bigint, {query_row}")
        return visiting.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, result)

    found = searched(bounded).checkpoint()
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k + 1, total))
    lacking = bounded.join(enough, bounded["asked_id"] == enough["query_id"], "left_anti").withColumn("least", F.lit(total))
    if not lacking.isEmpty():
        found = found.unionByName(searched(lacking)).distinct()
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1)
    named = (usable.where(wanted).distinct().withColumnRenamed("vec_id", "own_id").join(asked, "embedding")
             .select("own_id", F.col("asked_id").alias("query_id")))
    own = Window.partitionBy("own_id").orderBy("score", "vec_id")
    return (found.drop("rank").join(named, "query_id").where(F.col("vec_id") != F.col("own_id"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select(F.col("own_id").alias("query_id"), "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector of the table ``embeddings``."""
    configure(spark)
    shared_root(spark)
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
