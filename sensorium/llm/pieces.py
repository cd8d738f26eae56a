"""Encoding texts into the pieces of a SentencePiece vocabulary and decoding them, by suffix-array matching.

The distinct strings between spaces of a batch are joined into one text, and its suffixes are sorted by their first
characters, as many as the longest piece has. A binary search then finds where each piece of the vocabulary occurs, all
its occurrences at once. Every occurrence is an edge from one place in the text to a later one.

A byte-pair model has one right way through these edges. In it, each two neighbouring pieces stay as they are when the
model merges the two alone; no other way has that property throughout. So the edges are sorted by the place that they
lead to and relaxed in that order: a place is reached by the one edge whose piece stays apart from the piece before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from sensorium.llm.batches import Remembered, column_of, read_documents, steps, texts_of
from sensorium.llm.models import read_model, tokenizer_file
from sensorium.llm.token_counts import SPACE, space_units

#: Distinct strings whose pieces a worker remembers at most; then it starts anew.
REMEMBERED = 400_000
#: Strings that are joined and indexed at once.
_JOINED = 40_000
#: Stands between strings. No text holds it, as it is half of a surrogate pair.
_SEPARATOR = "\ud800"


class Vocabulary:
    """The pieces of a byte-pair model and its rule for merging them."""

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = p.get_piece_size()
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in range(self.size) if p.is_byte(i)}
        self.ids = {p.id_to_piece(i): i for i in range(self.size)
                    if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.pieces = [""] * self.size
        for piece, i in self.ids.items():
            self.pieces[i] = piece
        self.plain = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, i in self.bytes.items():
            self.plain[i] = bytes([value])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: the neighbours whose union scores best are joined first, the leftmost of equals."""
        parts = list(text)
        while True:
            unions = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not unions:
                return parts
            i = -max(unions)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def decode(self, ids: list[int]) -> str:
        """The text that pieces stand for, without the space that every encoded text begins with."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Apart(Remembered):
    """Whether two pieces, given as one number, stay apart when the model merges them alone."""

    limit = 1_000_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def compute(self, pair: int) -> bool:
        left, right = divmod(pair, self.vocabulary.size)
        pieces = self.vocabulary.pieces
        return self.vocabulary.merge(pieces[left] + pieces[right]) == [pieces[left], pieces[right]]


class Encoder(dict):
    """Piece ids, as 32-bit integers, by the string between two spaces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.apart = vocabulary, Apart(vocabulary)
        names = sorted(vocabulary.ids)
        self.piece = np.array([vocabulary.ids[name] for name in names])
        self.length = np.array([len(name) for name in names])
        self.width = int(self.length.max())
        self.letters = np.zeros((len(names), self.width), np.uint32)
        for row, name in zip(self.letters, names):
            row[:len(name)] = np.frombuffer(name.encode("utf-32-le"), np.uint32)
        self.span = np.zeros(vocabulary.size + 1, np.int64)
        self.span[self.piece] = self.length
        self.span[-1] = 1

    def _suffixes(self, text: np.ndarray) -> np.ndarray:
        """Places in the text, sorted by the characters that follow, as many as the longest piece has or more."""
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
        known = 1
        while True:
            after = np.zeros_like(rank)
            after[:-known] = rank[known:]
            keys = rank * (rank.max() + 1) + after
            order = np.argsort(keys)
            if known * 2 >= self.width:
                return order
            ordered = keys[order]
            rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            known *= 2

    def _ranges(self, text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's occurrences begin and end among the sorted suffixes, by binary search for all at once."""
        padded = np.concatenate([text, np.zeros(self.width, np.uint32)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)
        inside = np.arange(self.width) < self.length[:, None]
        found = []
        for beyond in (False, True):
            low, high = np.zeros(len(self.piece), np.int64), np.full(len(self.piece), len(order))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                seen, own = windows[order[middle]], self.letters[open_]
                differs = (seen != own) & inside[open_]
                first = differs.argmax(axis=1)
                row = np.arange(len(open_))
                smaller = np.where(differs[row, first], seen[row, first] < own[row, first], beyond)
                low[open_] = np.where(smaller, middle + 1, low[open_])
                high[open_] = np.where(smaller, high[open_], middle)
            found.append(low)
        return found[0], found[1]

    def learn(self, units: set[str]) -> None:
        """Encode the strings that aren't known yet, each with a space before it."""
        if len(self) > REMEMBERED:
            self.clear()
        new = sorted(units.difference(self))
        for start in range(0, len(new), _JOINED):
            self._match(new[start:start + _JOINED])

    def _match(self, new: list[str]) -> None:
        """Find the pieces of distinct strings in their joined text."""
        marked = [SPACE + unit.replace(" ", SPACE) for unit in new]
        joined = "".join(unit + _SEPARATOR for unit in marked)
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        begins = np.cumsum(sizes + 1) - sizes - 1
        last = self._relax(text, begins, sizes)

        ends = begins + sizes
        on_path = np.zeros(len(text) + 1, bool)
        at = ends
        while len(at):
            on_path[at] = True
            at = at - self.span[last[at]]
            at = at[last[at] >= 0]
        path = np.flatnonzero(on_path)
        ids = last[path]
        cuts = np.searchsorted(path, begins, side="right")
        cuts = np.append(cuts, len(path))
        unknown = np.flatnonzero(ids == self.vocabulary.size)
        odd = set(np.searchsorted(cuts, unknown, side="right") - 1)
        encoded = ids.astype(np.int32)
        for i, (unit, start, end) in enumerate(zip(new, cuts.tolist(), cuts[1:].tolist())):
            own = encoded[start:end]
            if i in odd:
                own = np.array([x for piece, place in zip(own.tolist(), path[start:end].tolist())
                                for x in self._spelled(piece, text[place - 1])], np.int32)
            self[unit] = own.tobytes()

    def _spelled(self, piece: int, letter: int) -> list[int]:
        """A piece, or the bytes of a letter that no piece has."""
        return [piece] if piece < self.vocabulary.size else [self.vocabulary.bytes[x] for x in chr(letter).encode()]

    def _relax(self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The last piece on the way to each place: -1 at the begin of a string, the vocabulary's size for a letter
        without a piece."""
        order = self._suffixes(text)
        low, high = self._ranges(text, order)
        count = high - low
        edge = np.repeat(np.arange(len(count)), count)
        start = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[edge]]
        piece, length = self.piece[edge], self.length[edge]
        covered = np.zeros(len(text), bool)
        covered[start[length == 1]] = True
        bare = np.flatnonzero(~covered & (text != ord(_SEPARATOR)))
        start = np.concatenate([start, bare])
        piece = np.concatenate([piece, np.full(len(bare), self.vocabulary.size)])
        length = np.concatenate([length, np.ones(len(bare), np.int64)])

        end = start + length
        depth = end - np.repeat(begins, sizes + 1)[end - 1]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        last = np.full(len(text) + 1, -1)
        levels = np.flatnonzero(np.diff(depth, prepend=0))
        for a, b in zip(levels, np.append(levels[1:], len(depth))):
            before, own = last[start[a:b]], piece[a:b]
            free = (before < 0) | (before == self.vocabulary.size) | (own == self.vocabulary.size)
            right = free.copy()
            tested = np.flatnonzero(~free)
            pairs = before[tested] * self.vocabulary.size + own[tested]
            right[tested] = np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))
            last[end[a:b][right]] = own[right]
        return last

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text."""
        units = [space_units(text) for text in texts]
        self.learn(set().union(*units))
        return [b"".join(map(self.__getitem__, own)) for own in units]


_encoders: dict[int, Encoder] = {}


def _encoder(model: bytes) -> Encoder:
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(Vocabulary(model))
    return _encoders[key]


def with_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``text`` of every document: its whole text encoded, and the text that
    these ids decode to.

    A null or empty text has no ids and decodes to the empty text. Decoding gives the text back as it was, but that the
    mark for spaces in the vocabulary (U+2581) comes back as a space. Repeated rows are each encoded.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model(model_path))

    def work(batches):
        encoder = _encoder(model.value)
        for batch in steps(batches):
            ids = encoder.encode(texts_of(batch))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            values = np.frombuffer(b"".join(ids), "<i4")
            ends = np.concatenate([[0], np.cumsum(sizes)])
            decoded = [encoder.vocabulary.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "doc_id"), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "token_ids", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id bigint, n_tokens bigint, token_ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document of the corpus, and the text decoded from them."""
    return with_pieces(read_documents(spark, folder), model_path or tokenizer_file("piece_bpe_32k.model"))
