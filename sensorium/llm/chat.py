"""Conversations as token ids for training, with a mask of the text that a model learns to write.

Every turn is put together from token ids: ids reserved for the marks of a turn's start and end stand around the
separately encoded role and text. No text can yield such an id, however it reads. In the written form of a conversation
the marks are strings, so those that occur in a text are escaped there, and given back when it is read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sensorium.llm.batches import column_of, steps, texts_of
from sensorium.llm.models import read_model
from sensorium.llm.token_files import TextIds

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that stand for control tokens in written conversations.
_CONTROL = r"\|(?=(?:im_start|im_end|endoftext)\|>)"
_PLAIN, _ESCAPED = re.compile(rf"<(\\*){_CONTROL}"), re.compile(rf"<\\(\\*){_CONTROL}")
#: Turns whose numbers share the quotient by this one stand in one row, so a very long conversation takes several rows.
TURNS_PER_PART = 1024
#: A row goes on in a further one when it holds this many ids.
TOKENS_PER_ROW = 1 << 20


def escape(text: str) -> str:
    """Put a backslash into each control string, also into one that has some already."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


class ChatTokens:
    """Token ids of turns, and turns of token ids, for one byte-level vocabulary."""

    def __init__(self, definition: bytes):
        self.texts = TextIds(definition)
        self.start = self.texts.tokenizer.get_vocab_size()
        self.end = self.start + 1
        self.line = self.encode(["\n"])[0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text by itself."""
        return [np.frombuffer(ids, "<i4") for ids in self.texts.encode(texts)]

    def turns(self, roles: list[str], texts: list[str]) -> Iterator[tuple[np.ndarray, int, int]]:
        """The ids of each turn, and where those of its text begin and end."""
        known = sorted(set(roles))
        names = dict(zip(known, self.encode([escape(x.replace("\\", "\\\\").replace("\n", "\\n")) + "\n" for x in known])))
        for role, ids in zip(roles, self.encode([escape(x) for x in texts])):
            first = 1 + len(names[role])
            yield np.concatenate([[self.start], names[role], ids, [self.end], self.line]), first, first + len(ids)

    def decode(self, ids: np.ndarray) -> str:
        return self.texts.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def read(self, ids: np.ndarray) -> Iterator[tuple[str, str, int]]:
        """Role, text and written length of each turn."""
        for start, end in zip(np.flatnonzero(ids == self.start), np.flatnonzero(ids == self.end)):
            written = self.decode(ids[start + 1:end])
            role, text = written.split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
            yield role, unescape(text), len(START) + len(written) + len(END) + 1

    def learned(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[str]:
        """The texts under the mask."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            yield unescape(self.decode(ids[start:end]))


def _mask(size: int, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """True inside the spans: the running sum of a one where each begins and a minus one where it ends."""
    change = np.zeros(size + 1, np.int32)
    begins, ends = np.array(list(spans), np.int64).reshape(-1, 2).T
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def format_conversations(conversations: DataFrame, tokenizer_path: str, learn: str = "assistant") -> DataFrame:
    """``conv_id``, ``part``, ``piece``, ``n_turns``, ``token_ids`` and ``loss_mask`` of every conversation.

    A row holds a conversation's turns in order of ``turn``, those of equal number by role and text. Only a very long
    one takes several rows, in order of ``part`` and ``piece``, which different tasks can write. The mask covers the
    texts of the role ``learn``. Null roles and texts count as empty, null turn numbers come first, and repeated rows
    are repeated turns. Other columns are not read.
    """
    definition = conversations.sparkSession.sparkContext.broadcast(read_model(tokenizer_path))
    kind = conversations.schema["conv_id"].dataType
    names = ["conv_id", "part", "piece", "n_turns", "token_ids", "loss_mask"]
    types = [to_arrow_type(kind), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.bool_())]

    def rows(batches):
        """Turn by turn: the conversation and part, the ids, and the place of a text to learn."""
        tokens = ChatTokens(definition.value)
        for batch in steps(batches):
            roles = texts_of(batch, "role")
            keys = zip(column_of(batch, "conv_id").to_pylist(), column_of(batch, "part").to_pylist())
            for key, role, (ids, first, last) in zip(keys, roles, tokens.turns(roles, texts_of(batch))):
                yield key, ids, (first, last) if role == learn else None

    def lines(batches):
        for (conversation, part), turns in groupby(rows(batches), key=lambda row: row[0]):
            piece, own, spans, size = 0, [], [], 0
            for _, ids, span in turns:
                if size > TOKENS_PER_ROW:
                    yield conversation, part, piece, len(own), np.concatenate(own), _mask(size, spans)
                    piece, own, spans, size = piece + 1, [], [], 0
                if span:
                    spans.append((size + span[0], size + span[1]))
                own.append(ids)
                size += len(ids)
            yield conversation, part, piece, len(own), np.concatenate(own), _mask(size, spans)

    def work(batches):
        waiting, size = [], 0
        for line in lines(batches):
            waiting.append(line)
            size += len(line[4])
            if size > TOKENS_PER_ROW:
                yield _batch(waiting)
                waiting, size = [], 0
        if waiting:
            yield _batch(waiting)

    def _batch(waiting):
        columns = list(zip(*waiting))
        ends = np.cumsum([0, *map(len, columns[4])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(x).astype(t)))
                 for x, t in ((columns[4], np.int32), (columns[5], bool))]
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns[:4], types)), *lists], names)

    part = F.floor(F.col("turn") / TURNS_PER_PART).cast("bigint")
    turns = conversations.select("conv_id", part.alias("part"), "turn", "role", "text")
    ordered = turns.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return ordered.mapInArrow(work, f"conv_id {kind.simpleString()}, part bigint, piece int, n_turns int, "
                                    "token_ids array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back from their ids and mask, and give digests of what they say.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and text, a line feed after each; ``loss_chars``
    and ``loss_sha256`` of the texts under the mask; ``formatted_chars``, the length of the written conversation.
    """
    definition = formatted.sparkSession.sparkContext.broadcast(read_model(tokenizer_path))
    kind = formatted.schema["conv_id"].dataType
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(batches):
        for batch in batches:
            ids, masks = column_of(batch, "token_ids"), column_of(batch, "loss_mask")
            for i, conversation in enumerate(column_of(batch, "conv_id").to_pylist()):
                yield (conversation, ids[i].values.to_numpy(),
                       masks[i].values.to_numpy(zero_copy_only=False).astype(bool))

    def work(batches):
        tokens, out = ChatTokens(definition.value), []
        for conversation, parts in groupby(rows(batches), key=lambda row: row[0]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            turns = chars = written = 0
            for _, ids, mask in parts:
                for role, text, length in tokens.read(ids):
                    said.update(f"{role}\n{text}\n".encode())
                    turns, written = turns + 1, written + length
                for text in tokens.learned(ids, mask):
                    learned.update(text.encode())
                    chars += len(text)
            out.append((conversation, turns, said.hexdigest(), chars, learned.hexdigest(), written))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
    return ordered.mapInArrow(work, f"conv_id {kind.simpleString()}, n_turns bigint, turns_sha256 string, "
                                    "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
