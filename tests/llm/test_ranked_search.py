"""Ranked search finds the documents that scoring every document finds."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from sensorium.llm import ranked_search


def terms(text):
    return re.findall("[^\\x00-/:-@\\[-`{-\\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, queries, keep):
    """The same ranking by scoring every document for every query."""
    held = [(i, Counter(terms(text))) for i, text in documents]
    filled, total = sum(bool(x) for _, x in held), sum(x.total() for _, x in held)
    holding = Counter(term for _, x in held for term in x)
    out = []
    for item, text in set(queries):
        scores = []
        for i, counts in held:
            m = 50 + 50 * counts.total() * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in set(terms(text)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:keep], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts whose words follow a steep distribution, with many copies and odd rows."""
    draw = np.random.default_rng(7)
    texts = [" ".join(f"W{int(x)}" for x in draw.zipf(1.4, draw.integers(1, 60)) if x < 5000) for _ in range(700)]
    odd = [None, "", "...", "ÉTÉ été_w3", "w1 " * 5000, "w1-w2\x00w3 ²", *[texts[3]] * 80]
    rows = list(enumerate([*texts, *odd], 100))
    draw.shuffle(rows)
    return [(int(i), None if text == "None" else text) for i, text in rows] + [(None, "w3 w4"), (105, "w3 w4 w5")]


@pytest.mark.parametrize("postings", [1 << 19, 300])
def test_ranks_equal_scoring_every_document(spark, documents, corpus, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2000)
    queries = [(i, corpus[7 * i][1]) for i in range(40)] + [(3, "w2 w3 w9"), (3, "w2 w3 w9"), (77, None), (78, "zzz"), (79, "")]
    table = spark.createDataFrame(queries, "item_id bigint, text string")
    found = ranked_search.ranked_documents(documents(corpus), table, 12)
    asked = [(item, text) for item, text in queries if text is not None]
    assert sorted(tuple(row) for row in found.collect()) == plain(corpus, asked, 12)


def test_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "w1")], "item_id bigint, text string")
    assert ranked_search.ranked_documents(documents([]), queries).count() == 0
    assert ranked_search.ranked_documents(documents(["w1"]), queries.limit(0)).count() == 0
