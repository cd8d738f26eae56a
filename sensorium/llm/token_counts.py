"""Counting the tokens of every document without encoding every word.

A piece model never merges across certain places of a text: no piece goes on with a space after another
character, and no piece joins a letter to a mark or digit. Texts therefore fall into *pre-tokens* whose tokens
can be counted one by one. Most of them are vocabulary strings that the model keeps whole, which is proved once per
model by encoding each string alone; they count as one token by a lookup. Only the others are merged, once per
distinct string and worker.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.batches import column_of, read_documents, steps, texts_of
from sensorium.llm.models import read_model, tokenizer_file

SPACE = "▁"
#: A run of spaces with the letters or the other characters that follow it. Superscript digits and vulgar fractions
#: are no letters here.
_NUMERIC_MARKS = "²³¹¼½¾"
PRE_TOKEN = re.compile(rf" *(?:[^\W\d_{_NUMERIC_MARKS}]+|(?:[^\w ]|[\d_{_NUMERIC_MARKS}])+)?")
_LONE_SPACE = re.compile(r" +[^ ]*")
#: Distinct strings whose counts a worker remembers at most; then it starts anew.
REMEMBERED = 400_000


def space_units(text: str) -> list[str]:
    """Cut a text before every space that follows another character, and drop that space.

    The model puts one space before a text, so every unit, also the first, stands for itself with one space before it.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text.startswith(" "):
        return [unit[1:] for unit in _LONE_SPACE.findall(" " + text)]
    return text.split(" ") if text else []


class TokenCounter(dict):
    """Token counts by space unit, for one piece model."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = self._whole_pieces()

    def _whole_pieces(self) -> frozenset[str]:
        """Vocabulary strings that encode alone as one token, after proving that no piece crosses a pre-token's end."""
        p = self.processor
        pieces = [p.id_to_piece(i).replace(SPACE, " ") for i in range(p.get_piece_size())
                  if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        crossing = [x for x in pieces if PRE_TOKEN.match(x).end() != len(x) or "\n" in x]
        if crossing:
            raise ValueError(f"pieces cross the ends of pre-tokens, which can't be counted alone: {crossing[:5]}")
        return frozenset(x for x, n in zip(pieces, self._merged(pieces)) if n == 1)

    def _merged(self, strings: list[str]) -> list[int]:
        """Tokens of each string as it stands inside a text. No piece holds a line feed, so nothing merges with the
        one put before each string; it and the model's own first space are taken off again."""
        before = len(self.processor.encode("\n"))
        return [len(ids) - before for ids in self.processor.encode(["\n" + x for x in strings], num_threads=1)]

    def learn(self, units: set[str]) -> None:
        """Count the units that aren't known yet."""
        if len(self) > REMEMBERED:
            self.clear()
            new = list(units)
        else:
            new = list(units.difference(self))
        cut = [PRE_TOKEN.findall(" " + unit)[:-1] for unit in new]
        rest = list({x for unit in cut for x in unit}.difference(self.whole))
        merged = dict(zip(rest, self._merged(rest)))
        self.update((unit, sum(merged.get(x, 1) for x in own)) for unit, own in zip(new, cut))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        units = [space_units(text) for text in texts]
        self.learn(set().union(*units))
        return [sum(map(self.__getitem__, own)) for own in units]


_counters: dict[int, TokenCounter] = {}


def _counter(model: bytes) -> TokenCounter:
    key = hash(model)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(model)
    return _counters[key]


def with_token_counts(documents: DataFrame, model_path: str, text: str = "text",
                      also: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``also``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted each; other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model(model_path))
    chosen = documents.select(*also, text)

    def work(batches):
        for batch in steps(batches, text):
            texts = texts_of(batch, text)
            counts = _counter(model.value).count(texts)
            sizes = [len(x) if x.isascii() else len(x.encode()) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [*(column_of(batch, name) for name in also), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                [*also, "n_bytes", "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(work, f"{fields}, n_bytes bigint, n_tokens bigint")


def count_document_tokens(spark: SparkSession, folder: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = with_token_counts(read_documents(spark, folder), model_path or tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
