"""Phrases whose words stand together far more often than their parts do, for each language.

Phrases are counted length by length. One can only be frequent if both phrases that it holds without its last and
without its first word are, so all others are passed over by a filter of fixed size. What is left is counted by number:
words are numbered by falling frequency and frequent pairs are numbered anew in the same way, so that most occurrences
fall into few tiles of the plane of first part and last word. Such a tile is counted in a dense array; the occurrences
of the others are sorted and counted as they are.

The most frequent words are numbered once for all tasks. Phrases with other words travel as text.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.batches import column_of, read_documents, steps

#: Words that get a number known to all tasks, by falling frequency.
NUMBERED = 1 << 18
#: Bits of the filter of frequent phrases.
FILTER_BITS = 26
#: Bits of a word's number in the number of a phrase, which allows for phrases of three words.
_WORD_BITS = 21
_WORD = (1 << _WORD_BITS) - 1
_TILE_BITS = 10
_TILES = 64
#: Occurrences that are counted together, and distinct phrases or words that a task holds before it passes them on.
_AT_ONCE = 1 << 20
_HELD = 1 << 21
#: Rows that a task hands over at once.
_ROWS = 1 << 16
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Marks that part two phrases become full stops, A to Z lower case.
_SPELLING = bytes.maketrans(b",;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))
_COUNTS = "lang string, phrase string, n bigint"


def words_and_stops(texts: list[bytes]) -> list[bytes]:
    """The words of texts in UTF-8, with a full stop wherever no phrase goes on."""
    return b".".join(texts).translate(_SPELLING).replace(b".", b" . ").split()


def _by_language(batches) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language, step by step."""
    for batch in steps(batches):
        languages = pc.fill_null(column_of(batch, "lang"), "und")
        texts = column_of(batch, "text").cast(pa.binary())
        for language in pc.unique(languages).to_pylist():
            yield language, texts.filter(pc.equal(languages, language)).drop_null().to_pylist()


def _rows(lang: list, phrase: Sequence[bytes], n: Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                       pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every word."""

    def work(batches):
        counts: dict[str, Counter] = {}
        for language, texts in _by_language(batches):
            own = counts.setdefault(language, Counter())
            own.update(words_and_stops(texts))
            if sum(map(len, counts.values())) > _HELD // 8:
                yield from passed_on(counts)
                counts = {}
        yield from passed_on(counts)

    def passed_on(counts):
        for language, own in counts.items():
            own.pop(b".", None)
            items = iter(own.items())
            while some := list(islice(items, _ROWS)):
                yield _rows([language] * len(some), *zip(*some))

    parts = documents.select("lang", "text").mapInArrow(work, _COUNTS)
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _hash(language: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(language.encode() + b"\t" + word)


def _bits(hashes: list[np.ndarray]) -> np.ndarray:
    """The filter's bit for phrases, from the hashes of their first, second ... words."""
    return (sum(x * odd for x, odd in zip(hashes, _ODD)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _set_bits(packed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the bits are set in a packed filter."""
    return packed[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each phrase in ``frequent``. Others can share it, so it only rules phrases out."""

    def work(batches):
        for batch in batches:
            languages = column_of(batch, "lang").to_pylist()
            phrases = [x.split(b" ") for x in column_of(batch, "phrase").cast(pa.binary()).to_pylist()]
            hashes = np.array([[_hash(x, word) for word in own] for x, own in zip(languages, phrases)], np.uint64)
            if len(hashes):
                yield pa.RecordBatch.from_arrays([pa.array(_bits(list(hashes.T)))], ["bit"])

    bits = frequent.select("lang", "phrase").mapInArrow(work, "bit bigint")
    maps = (bits.groupBy(F.floor(F.col("bit") / 32768).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("map")))
    packed = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row, own in maps.collect():
        packed[row * 4096:(row + 1) * 4096] = np.frombuffer(own, np.uint8)
    return packed


def most_frequent(frequent: DataFrame, most: int = NUMBERED) -> pa.Table:
    """At most ``most`` phrases with their languages, by falling frequency, and none that is rarer than one left out."""
    size = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for own, phrases in frequent.groupBy(size).count().orderBy(F.desc(size)).collect():
        total += phrases
        if total > most:
            break
        least = own
    chosen = frequent.where(size >= least if least is not None else F.lit(False)).select("lang", "phrase", "n")
    order = [("n", "descending"), ("lang", "ascending"), ("phrase", "ascending")]
    return chosen.toArrow().sort_by(order).select(["lang", "phrase"])


def _pairs(phrases: pa.Table) -> list[tuple[str, bytes]]:
    """Phrases with their languages, as a task uses them."""
    return list(zip(phrases["lang"].to_pylist(), phrases["phrase"].cast(pa.binary()).to_pylist()))


class WordNumbers:
    """Numbers of words by language: the common ones first, then others that may be frequent as they come up; -1 for
    the rest and for a full stop."""

    def __init__(self, common: pa.Table, allowed: np.ndarray):
        self.allowed, self.common = allowed, len(common)
        self.words = _pairs(common)
        self.hashes = array("Q", [_hash(*own) for own in self.words])
        self.languages: dict[str, dict[bytes, int]] = {}
        for i, (language, word) in enumerate(self.words):
            self.languages.setdefault(language, {b".": -1})[word] = i

    def number(self, language: str, tokens: list[bytes]) -> np.ndarray:
        known = self.languages.setdefault(language, {b".": -1})
        new = list(set(tokens).difference(known))
        hashes = np.array([_hash(language, word) for word in new], np.uint64)
        for i in np.flatnonzero(_set_bits(self.allowed, _bits([hashes]))).tolist():
            known[new[i]] = len(self.words)
            self.words.append((language, new[i]))
            self.hashes.append(int(hashes[i]))
        return np.fromiter(map(known.get, tokens, repeat(-1)), np.int64, len(tokens))

    def parts(self, phrases: pa.Table) -> np.ndarray:
        """The numbers of phrases that hold common words only."""
        ids = ([self.languages[language].get(word, _WORD) for word in phrase.split(b" ")]
               for language, phrase in _pairs(phrases) if language in self.languages)
        return np.array([a << _WORD_BITS | b for a, b in ids if max(a, b) < self.common], np.int64)

    @property
    def full(self) -> bool:
        return len(self.words) > _WORD // 2

    def forget(self) -> None:
        """Drop the numbers that only this task knows."""
        for language, word in self.words[self.common:]:
            del self.languages[language][word]
        del self.words[self.common:], self.hashes[self.common:]


def count_tiles(row: np.ndarray, column: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs of a ``row`` and ``column`` that fall into well filled tiles.

    Gives the numbers of phrases, with ``rows`` the number of each row's part, their counts, and which pairs are left.
    """
    inside = (row >= 0) & (row < _TILES << _TILE_BITS) & (column < _TILES << _TILE_BITS)
    tile = np.where(inside, (row >> _TILE_BITS) * _TILES + (column >> _TILE_BITS), _TILES * _TILES)
    filled = np.bincount(tile, minlength=_TILES * _TILES + 1)[:-1] >= 1 << (2 * _TILE_BITS - 3)
    dense = np.flatnonzero(filled)
    left = ~np.append(filled, False)[tile]
    phrases, counts = [], []
    mask = (1 << _TILE_BITS) - 1
    for own in dense:
        at = tile == own
        cells = np.bincount((row[at] & mask) << _TILE_BITS | column[at] & mask)
        used = np.flatnonzero(cells)
        part = rows[(own // _TILES << _TILE_BITS) + (used >> _TILE_BITS)]
        phrases.append(part << _WORD_BITS | (own % _TILES << _TILE_BITS) + (used & mask))
        counts.append(cells[used])
    return np.concatenate([*phrases, np.empty(0, np.int64)]), np.concatenate([*counts, np.empty(0, np.int64)]), left


def phrase_counts(documents: DataFrame, size: int, least: int, common: pa.Table, shorter: DataFrame,
                  words: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases of ``size`` words that occur ``least`` times or more.

    ``shorter`` are the frequent phrases of one word less, ``words`` the filter of frequent words.
    """
    ranked = most_frequent(shorter, _TILES << _TILE_BITS) if size > 2 else None
    allowed = words if size == 2 else phrase_filter(shorter)
    sent = documents.sparkSession.sparkContext.broadcast((common, words, allowed, ranked))

    def work(batches):
        common, words, allowed, ranked = sent.value
        numbers = WordNumbers(common, words)
        parts = np.arange(len(common)) if ranked is None else numbers.parts(ranked)
        by_number = np.argsort(parts)
        ordered = parts[by_number]
        waiting, counted, size_now, held = [], [], 0, 0

        def found(language, texts):
            """The numbers of the phrases in some texts of which both shorter phrases may be frequent."""
            ids = numbers.number(language, words_and_stops(texts))
            n = max(0, len(ids) - size + 1)
            good = np.logical_and.reduce([ids[i:n + i] >= 0 for i in range(size)])
            at = np.flatnonzero(good)
            if size > 2:
                hashes = np.frombuffer(numbers.hashes, np.uint64)
                for shift in (0, 1):
                    bit = _bits([hashes[ids[at + shift + i]] for i in range(size - 1)])
                    at = at[_set_bits(allowed, bit)]
            return sum(ids[at + i] << (_WORD_BITS * (size - 1 - i)) for i in range(size))

        def count():
            """Count the waiting occurrences."""
            phrases = np.concatenate(waiting)
            part, last = phrases >> _WORD_BITS, phrases & _WORD
            row = part
            if size > 2:
                place = np.minimum(np.searchsorted(ordered, part), max(len(ordered) - 1, 0))
                row = np.where(ordered[place] == part, by_number[place], -1) if len(ordered) else part * 0 - 1
            tiled, counts, left = count_tiles(np.where(row < len(parts), row, -1), last, parts)
            sparse = np.unique(phrases[left], return_counts=True)
            return np.concatenate([tiled, sparse[0]]), np.concatenate([counts, sparse[1]])

        def passed_on():
            """Counts by number, and as text where a word has no common number."""
            phrases, place = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
            n = np.zeros(len(phrases), np.int64)
            np.add.at(n, place, np.concatenate([x for _, x in counted]))
            ids = np.stack([phrases >> (_WORD_BITS * (size - 1 - i)) & _WORD for i in range(size)])
            rare = (ids >= numbers.common).any(axis=0)
            del place
            known, counts = phrases[~rare], n[~rare]
            for i in range(0, len(known), _ROWS):
                some = known[i:i + _ROWS]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.nulls(len(some), pa.string()),
                                                  pa.nulls(len(some), pa.string()), pa.array(counts[i:i + _ROWS])], names)
            spelled, counts = ids[:, rare].T, n[rare]
            for i in range(0, len(spelled), _ROWS):
                own = [[numbers.words[x] for x in line] for line in spelled[i:i + _ROWS].tolist()]
                text = _rows([line[0][0] for line in own], [b" ".join(word for _, word in line) for line in own],
                             counts[i:i + _ROWS])
                yield pa.RecordBatch.from_arrays([pa.nulls(len(own), pa.int64()), *text.columns], names)

        for language, texts in _by_language(batches):
            waiting.append(found(language, texts))
            size_now += len(waiting[-1])
            if size_now >= _AT_ONCE or numbers.full:
                counted.append(count())
                held += len(counted[-1][0])
                waiting, size_now = [], 0
            if held >= _HELD or numbers.full:
                yield from passed_on()
                counted, held = [], 0
            if numbers.full:
                numbers.forget()
        if waiting:
            counted.append(count())
        if counted:
            yield from passed_on()

    def spelled(batches):
        common = _pairs(sent.value[0])
        for batch in batches:
            ids = column_of(batch, "number").to_numpy()
            lines = [[common[i >> (_WORD_BITS * (size - 1 - k)) & _WORD] for k in range(size)] for i in ids.tolist()]
            yield _rows([line[0][0] for line in lines], [b" ".join(word for _, word in line) for line in lines],
                        column_of(batch, "n"))

    names = ["number", "lang", "phrase", "n"]
    parted = documents.select("lang", "text").mapInArrow(work, f"number bigint, {_COUNTS}")
    frequent = (parted.groupBy("number", "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                .checkpoint())
    numbered = frequent.where(F.col("number").isNotNull()).select("number", "n").mapInArrow(spelled, _COUNTS)
    return numbered.unionByName(frequent.where(F.col("number").isNull()).drop("number"))


def _slice(first, length):
    return F.array_join(F.slice("words", first, length), " ")


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of each phrase's weakest cut: how often its two parts occur by themselves, and the
    square of the phrase's count over their product, in millionths. All counts are exact."""
    cuts = (phrases.withColumn("words", F.split("phrase", " "))
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("left", _slice(F.lit(1), F.col("cut")))
            .withColumn("right", _slice(F.col("cut") + 1, F.size("words") - F.col("cut"))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    for count in ("n", "l", "r"):
        cuts = cuts.withColumn(count, F.col(count).cast("decimal(15,0)"))
    cuts = cuts.withColumn("score", F.expr("1000000 * (n * n) div (l * r)"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("n").alias("a"), weakest.alias("w"))
    return weakest.select("lang", "phrase", *(F.col(x).cast("bigint").alias(x.split(".")[-1])
                                              for x in ("a", "w.l", "w.r", "w.score")))


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, keep: int = 2000,
                 inside: float = 0.5) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's ``keep`` best phrases.

    A phrase has two to ``most_words`` (three at most) words and occurs ``a`` times, ``least`` or more; ``n`` counts the
    language's words. One that stands within a longer such phrase for the share ``inside`` of its occurrences or more is
    left out. Words are parted by spaces and tabs, phrases by punctuation and line ends, and A to Z count as lower case.
    Documents without a language count as ``und``. Null texts have no words; repeated rows count each.
    """
    if not 2 <= most_words <= 3:
        raise ValueError("phrases have two or three words")
    counts = word_counts(documents).checkpoint()
    words = counts.where(F.col("n") >= least)
    common, allowed = most_frequent(words), phrase_filter(words)
    levels = [words]
    for size in range(2, most_words + 1):
        levels.append(phrase_counts(documents, size, least, common, levels[-1], allowed).checkpoint())
    phrases, known = levels[1], levels[0].unionByName(levels[1])
    for longer in levels[2:]:
        phrases = phrases.unionByName(longer)
    held = (phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
            .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
            .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
            .groupBy("lang", _slice(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    share = round(inside * 100)
    covered = phrases.join(held, ["lang", "phrase"]).where(100 * F.col("longer") >= share * F.col("n"))
    left = scored(phrases, known).join(covered.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Parts of a language are ranked first, so one task gets a bounded number of rows however many phrases there are.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = (left.withColumn("part", part)
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
           .where(F.col("rank") <= keep))
    ranked = (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
              .where(F.col("rank") <= keep))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return collocations(read_documents(spark, folder))
