"""Token ids of a corpus as Parquet files that can be read in part.

One row per document, in ascending ``doc_id`` order over all files:

* ``doc_id``, ``part`` and ``first`` (the place of the document's first id within its part) and ``n_tokens`` are
  delta-encoded, as they grow steadily or vary little;
* ``tokens`` is a list column with a dictionary: a vocabulary of 50,000 ids packs into two bytes an id.

Row groups and pages are kept small, and Parquet's page index says which documents a page holds. A reader that asks
for a few documents reads only their pages, and one that asks for lengths or offsets reads no token at all.
"""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.batches import column_of, read_documents, steps, texts_of
from sensorium.llm.models import read_model, tokenizer_file
from sensorium.session import scratch_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Distinct strings whose ids a worker remembers at most; then it starts anew.
REMEMBERED = 400_000
#: A space before a character that isn't white space always begins a pre-token; one before white space may not.
_CUT = re.compile(r" (?=\S)")
_UNCUT = re.compile(r" (?!\S)")
#: How byte-level vocabularies cut a text before they merge.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters stand for
    themselves, the others for the characters from 256 on, in order."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class TextIds(dict):
    """Token ids, as little-endian 32-bit integers, by the string between two spaces at which texts are cut.

    A byte-level vocabulary's split pattern always cuts before a space that no white space of any kind follows, so such
    strings encode alone, with their space, as they do inside a text. Each distinct pre-token of a batch is merged once.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self.letters = _byte_letters()
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile("|".join(special) or r"(?!)").search

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of pre-tokens. The byte FF, which no UTF-8 text has, stands between them while they are respelled."""
        merge = self.tokenizer.model.tokenize
        spelled = b"\xff".join([word.encode() for word in words]).decode("latin-1").translate(self.letters)
        return [array("I", [token.id for token in merge(word)]).tobytes() for word in spelled.split("\xff")]

    def _encoded(self, strings: list[str]) -> list[bytes]:
        cut = [PRE_TOKEN.findall(x) for x in strings]
        words = {word for own in cut for word in own}
        ids = {word: self[word[1:]] for word in words if word[0] == " " and word[1:] in self}
        rest = list(words.difference(ids))
        ids.update(zip(rest, self._merged(rest)))
        return [b"".join(map(ids.__getitem__, own)) if not self.has_special(x) else
                array("I", self.tokenizer.encode(x, add_special_tokens=False).ids).tobytes()
                for x, own in zip(strings, cut)]

    def learn(self, units: set[str]) -> None:
        """Encode the strings that aren't known yet, each with a space before it."""
        if len(self) > REMEMBERED:
            self.clear()
        new = units.difference(self)
        words = [x for x in new if x.isalpha()]
        if words:
            self.update(zip(words, self._merged([" " + x for x in words])))
        others = list(new.difference(words))
        self.update(zip(others, self._encoded([" " + x for x in others])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        units = [_CUT.split(text) if _UNCUT.search(text) else text.split(" ") for text in texts]
        first = self._encoded([own.pop(0) for own in units])
        self.learn(set().union(*units))
        return [start + b"".join(map(self.__getitem__, own)) for start, own in zip(first, units)]


_encoders: dict[int, TextIds] = {}


def _encoder(definition: bytes) -> TextIds:
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextIds(definition)
    return _encoders[key]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Encode the whole text of every document, append ``end_id`` and write the ids to ``folder``.

    A null or empty text has the end id alone. Documents without an id come first; repeated ids stand side by side,
    in the order of their texts. Other columns are not read.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_model(tokenizer_path))
    end = array("I", [end_id]).tobytes()

    def work(batches):
        encoder = _encoder(definition.value)
        part, first = TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids = [own + end for own in encoder.encode(texts_of(batch))]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = np.concatenate([[0], np.cumsum(sizes)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "doc_id"), pa.array(np.full(len(ids), part), pa.int32()),
                 pa.array(first + ends[:-1], pa.int64()), pa.array(sizes, pa.int64()), tokens],
                ["doc_id", "part", "first", "n_tokens", "tokens"])
            first += int(ends[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(work, "doc_id bigint, part int, first bigint, n_tokens bigint, tokens array<int>")
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .parquet(folder))


def read_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``, without reading any token."""
    return _with_start(spark, spark.read.parquet(folder), folder).select("doc_id", "start", "n_tokens")


def read_tokens(spark: SparkSession, folder: str, from_id: int | None = None, to_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of the documents with ids from ``from_id`` to ``to_id``.

    The bounds reach the files' page indexes, so pages of other documents are skipped.
    """
    stored = spark.read.parquet(folder)
    if from_id is not None:
        stored = stored.where(F.col("doc_id") >= from_id)
    if to_id is not None:
        stored = stored.where(F.col("doc_id") <= to_id)
    return _with_start(spark, stored, folder).select("doc_id", "start", "n_tokens", "tokens")


def _with_start(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    """Add each document's place in the whole corpus: the sizes of the parts before its own, and its place therein.

    The parts are as many as the tasks that wrote them, so their sizes fit one task and a broadcast.
    """
    parts = spark.read.parquet(folder).groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("part")) - F.col("_size")
    return (stored.join(F.broadcast(parts.select("part", before.alias("_before"))), "part")
            .withColumn("start", F.col("_before") + F.col("first")))


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``: the CRC-32 of a document's ids as little-endian unsigned
    32-bit integers."""

    def work(batches):
        for batch in batches:
            lists = column_of(batch, "tokens")
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = (lists.offsets.to_numpy() * 4).tolist()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(column_of(batch, x) for x in ("doc_id", "start", "n_tokens")),
                                              pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(work, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_checksums(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back and give each document's place, length and
    checksum."""
    documents = read_documents(spark, folder)
    files = scratch_path(spark, "token-files")
    write_token_files(documents, tokenizer_path or tokenizer_file("byte_bpe_50k.json"), files)
    return checksums(read_tokens(spark, files))
