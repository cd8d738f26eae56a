"""Phrase counts and scores equal those of a plain count over all words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorium.llm import phrases


def plain(rows, least, keep, inside=50):
    """The same result by counting every phrase of one to three words in Python."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {x: n for x, n in own.items() if len(x) > 1 and n >= least}
        found = []
        for x, a in frequent.items():
            if any(len(y) > len(x) and 100 * n >= inside * a and x in (y[:2], y[1:]) for y, n in frequent.items()):
                continue
            cuts = [(1_000_000 * a * a // (own[x[:k]] * own[x[k:]]), k) for k in range(1, len(x))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(x).encode(), own[x[:k]], own[x[k:]]))
        out += [(lang, rank, x.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, x, left, right) in enumerate(sorted(found)[:keep], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that phrases repeat, with odd characters and marks between them."""
    draw = np.random.default_rng(3)
    words = ["a", "B", "c", "new", "york", "City", "l'été", " ", "\x1c", "ß", "日本", "x-y"]
    marks = [" ", "  ", "\t", ". ", "\n", "!", " ", " ", " "]
    made = []
    for i in range(300):
        text = "".join(words[int(abs(draw.normal(0, 4))) % 12] + marks[draw.integers(9)] for _ in range(40))
        made.append((["en", "fr", None, "und"][i % 4], text + " New York City"))
    return [*made, *made[:5], ("en", None), ("en", ""), ("xx", "..."), ("de", "lone words " * 12)]


@pytest.mark.parametrize("numbered", [1 << 18, 6, 0])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, numbered):
    monkeypatch.setattr(phrases, "most_frequent", lambda frequent, *_, own=phrases.most_frequent: own(frequent, numbered))
    table = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, phrase string")
    for keep in (2000, 7):
        found = phrases.collocations(table, least=10, keep=keep)
        assert sorted(tuple(row) for row in found.collect()) == plain(rows, 10, keep)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).count() == 0


def test_filled_tiles_are_counted_densely():
    draw = np.random.default_rng(5)
    row = np.concatenate([draw.integers(0, 40, 400_000), draw.integers(-1, 90_000, 5_000)])
    column = np.concatenate([draw.integers(1024, 1100, 400_000), draw.integers(0, 90_000, 5_000)])
    rows = np.arange(90_000) * 3
    numbers, counts, left = phrases.count_tiles(row, column, rows)
    assert 0 < left.sum() <= 5_000
    want = Counter(((rows[row[~left]] << 21) | column[~left]).tolist())
    assert dict(zip(numbers.tolist(), counts.tolist())) == want
