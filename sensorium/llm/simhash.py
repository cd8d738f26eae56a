"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it set, so texts that
share most of their shingles have fingerprints that differ in few bits.

To find all fingerprints that differ in at most ``d`` bits without comparing all pairs, the 64 bits are cut into
``d + 2`` blocks. ``d`` differing bits spoil at most ``d`` blocks, so a close pair agrees in two blocks at least.
Fingerprints are therefore brought together once for each pair of blocks, by the value of those two, and compared
there. Only distinct fingerprints take part: exact copies cost nothing however many there are. Among fingerprints that
meet, links are passed on as a star for each connected set and not as all pairs, so a large group of near copies
yields as many links as it has members.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorium.llm.batches import column_of, read_documents, steps, texts_of
from sensorium.operators.components import connected_components

HASH_SEED = 42
#: Fingerprints that share a block value and are compared in one piece. Larger meetings are cut into pieces that are
#: compared two by two, in tasks of their own.
CROWD = 8192
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer, 0 for a text without words.

    Words are separated by ASCII white space, and A to Z count as lower case. A text with fewer words than a shingle
    has one shingle of all its words.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start:start + _HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row. A null text counts as an empty one."""

    def work(batches):
        for batch in steps(batches):
            prints = [fingerprint(text, shingle_words) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([column_of(batch, "doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id bigint, fingerprint bigint")


def _stars(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of equal key which differ in at most ``distance`` bits. Keys are sorted."""
    n, bits = len(keys), prints.view(np.uint64)
    ends = np.searchsorted(keys, keys, side="right")
    root = np.arange(n)
    first, step = np.arange(n), 1
    while len(first := first[ends[first] > first + step]):
        near = np.bitwise_count(bits[first] ^ bits[first + step]) <= distance
        a, b = first[near], first[near] + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(above := root[root], root):
                root = above
        step += 1
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _meet(keyed: DataFrame, distance: int, crowd: int | None) -> DataFrame:
    """Compare the fingerprints of equal ``key``: columns ``a`` and ``b`` of links, or, where more than ``crowd``
    share a key, ``a`` with its ``key`` and the number of its ``piece``."""

    def out(a, b=None, key=None, piece=None):
        nulls = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a), nulls if b is None else pa.array(b), nulls if key is None else pa.array(key),
             nulls if piece is None else pa.array(np.full(len(a), piece, np.int64))], ["a", "b", "key", "piece"])

    def work(batches):
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        crowded, piece = None, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, column_of(batch, "key").to_numpy()])
                prints = np.concatenate([prints, column_of(batch, "fingerprint").to_numpy()])
            if not len(keys):
                continue
            if keys[0] == crowded:
                stop = np.searchsorted(keys, crowded, side="right")
                yield out(prints[:stop], key=keys[:stop], piece=piece)
                keys, prints, piece = keys[stop:], prints[stop:], piece + 1
                if not len(keys):
                    continue
            done = len(keys) if batch is None else np.searchsorted(keys, keys[-1])
            if done:
                yield out(*_stars(keys[:done], prints[:done], distance))
                keys, prints = keys[done:], prints[done:]
            if crowd and len(keys) > crowd:
                crowded, piece = keys[0], 1
                yield out(prints, key=keys, piece=0)
                keys, prints = keys[:0], prints[:0]

    ordered = keyed.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(work, "a bigint, b bigint, key bigint, piece bigint")


def close_links(prints: DataFrame, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` differing in at most ``distance`` bits.

    Fingerprints within the distance are connected, directly or through others, and no others are.
    """
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col("fingerprint")
    parts = [F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(cuts, cuts[1:])]
    keys = [F.xxhash64(F.lit(i), F.lit(j), parts[i], parts[j]) for i, j in combinations(range(blocks), 2)]
    met = _meet(prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")), distance, crowd).checkpoint()
    links = met.where(F.col("b").isNotNull()).select("a", "b")
    crowded = met.where(F.col("b").isNull())
    if crowded.isEmpty():
        return links
    sizes = crowded.groupBy("key").agg(F.max("piece").alias("last"))
    pieces = crowded.join(sizes, "key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
    pairs = pieces.select(F.col("a").alias("fingerprint"), F.xxhash64(
        "key", F.least("piece", "other"), F.greatest("piece", "other")).alias("key"))
    return links.unionByName(_meet(pairs, distance, None).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every document.

    Documents are linked where their fingerprints differ in at most ``distance`` bits; ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links. Texts without words share the fingerprint 0. Repeated rows are kept
    and share a group. A missing ``doc_id`` is no smallest one: a group of such rows alone has a null component.
    """
    return _grouped(documents, shingle_words, distance).drop("component")


def _grouped(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """The near-duplicate groups with ``component``, a fingerprint that names the group: where an id stands for several
    texts, groups can share their smallest one."""
    prints = with_fingerprints(documents, shingle_words).checkpoint()
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).checkpoint()
    groups = connected_components(close_links(lowest, distance), "a", "b").withColumnRenamed("node", "fingerprint")
    linked = groups.join(lowest, "fingerprint")
    linked = linked.join(linked.groupBy("component").agg(F.min("lowest").alias("reached")), "component")
    named = (lowest.join(linked.select("fingerprint", "component", "reached"), "fingerprint", "left")
             .select("fingerprint", F.coalesce("reached", "lowest").alias("component_id"),
                     F.coalesce("component", "fingerprint").alias("component")).checkpoint())
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Keep of each group of near duplicates one document with the smallest ``doc_id``, with all its columns.

    Rows without a ``doc_id`` stay. Where an id is repeated, each of its rows is judged by its own text, and one of
    equal rows is kept.
    """
    groups = _grouped(documents, shingle_words, distance).where(F.col("doc_id").isNotNull())
    kept = (groups.where(F.col("doc_id") == F.col("component_id")).groupBy("component")
            .agg(F.min("doc_id").alias("doc_id"), F.min("fingerprint").alias("_fingerprint")).drop("component"))
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"))
    dropped = rows.join(kept.join(rows.where("rows = 1"), "doc_id", "left_semi"), "doc_id", "left_anti").select("doc_id")
    names = [documents[name] for name in documents.columns]
    whole = documents.join(dropped, "doc_id", "left_anti").select(*names)
    repeated = kept.join(rows.where("rows > 1"), "doc_id", "left_semi").checkpoint()
    if repeated.isEmpty():
        return whole

    def work(batches):
        for batch in steps(batches):
            prints = pa.array([fingerprint(text, shingle_words) for text in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, "_fingerprint"])

    schema = StructType([*documents.schema.fields, StructField("_fingerprint", LongType())])
    judged = documents.join(repeated.select("doc_id").distinct(), "doc_id", "left_semi").select(*names)
    judged = judged.mapInArrow(work, schema).join(repeated, ["doc_id", "_fingerprint"], "left_semi")
    return whole.unionByName(judged.dropDuplicates(["doc_id", "_fingerprint"]).select(*documents.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
