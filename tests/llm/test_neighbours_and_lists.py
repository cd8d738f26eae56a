"""Nearest neighbours and dated URL lists against brute force."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sensorium.llm.neighbours import MultiIndex, nearest_neighbours
from sensorium.llm.url_filter import covering_entries, judge_captures, validity_intervals


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, score int")


def test_neighbours_with_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).astype("f4").tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[100][1]) for i in range(300)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [1.0]), (5500, [])]
    found = nearest_neighbours(_vectors(spark, rows + odd), F.col("vec_id") % 100 == 0).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    hits = 0
    queries = [i for i in ids.tolist() if i % 100 == 0]
    assert {r.query_id for r in found} == set(queries)
    for query in queries:
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        away = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        away[ids == query] = np.inf
        want = ids[np.lexsort((ids, away))[:10]].tolist()
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(abs(score - away[ids == i][0]) < 1e-12 for _, i, score in own)
        hits += len(set(want) & {i for _, i, _ in own})
        if query == 100 or query >= 2000:
            assert [i for _, i, _ in own] == want
    assert hits >= 0.9 * 10 * len(queries)


def test_queries_that_lack_neighbours_visit_every_cell(spark, monkeypatch):
    """With a share of nothing, a query first sees a few cells only, which often hold fewer neighbours than it wants."""
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).astype("f4").tolist()) for i in range(3000)]
    monkeypatch.setattr(MultiIndex, "_share", lambda self, sample, k: 0.0)
    found = nearest_neighbours(_vectors(spark, rows), F.col("vec_id") % 100 == 0).collect()
    matrix = np.array([v for _, v in rows], float)
    near = {i: set(np.argsort(((matrix - matrix[i]) ** 2).sum(axis=1))[1:11].tolist()) for i in range(0, 3000, 100)}
    assert len(found) == 300 and sum(r.vec_id in near[r.query_id] for r in found) > 200


def test_few_vectors_are_all_found(spark):
    found = nearest_neighbours(_vectors(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])]), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert nearest_neighbours(_vectors(spark, []), F.lit(True)).count() == 0
    assert nearest_neighbours(_vectors(spark, [(0, [1.0])]), F.lit(True)).count() == 0


def _day(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


CHANGES = [("spam", "Bad.com", _day(10), True), ("spam", "bad.com", _day(20), False), ("spam", "bad.com", _day(200), True),
           ("spam", "bad.com", _day(200), True), ("adult", "ok.org/x/y/", _day(0), True), ("adult", None, _day(0), True),
           ("spam", "same.com", _day(5), True), ("spam", "same.com", _day(5), False)]


def _changes(spark, rows=CHANGES):
    return spark.createDataFrame(rows, "list_name string, entry string, changed_at timestamp, listed boolean")


def test_intervals(spark):
    found = {(r.entry, r.active_from, r.active_until) for r in validity_intervals(_changes(spark)).collect()}
    assert found == {("bad.com", _day(10), _day(20)), ("bad.com", _day(200), None), ("ok.org/x/y", _day(0), None),
                     ("same.com", _day(5), None)}


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    cases = [("http://a.BAD.com/x", 9, []), ("http://a.bad.com./x", 10, ["spam"]), ("//u:p@bad.com:80?q", 19, ["spam"]),
             ("http://bad.com", 20, []), ("http://bad.com", 199, []), ("http://bad.com", 2000, ["spam"]),
             ("http://notbad.com", 15, []), ("http://ok.org/x/y/z", 3, ["adult"]), ("http://ok.org/x/yy/", 3, []),
             ("http://sub.ok.org/x/y/", 3, []), ("no url", 15, []), (None, 15, []), ("http://bad.com", None, [])]
    rows = [(i, url, None if day is None else _day(day), "text") for i, (url, day, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:2], "page_id bigint, url string, fetched_at timestamp, entry string")
    found = judge_captures(captures, _changes(spark)).collect()
    assert len(found) == len(cases)
    assert {r.page_id: (r.blocked, r.lists) for r in found} == {i: (bool(x[2]), x[2]) for i, x in enumerate(cases)}
    assert not any(r.blocked for r in judge_captures(captures, _changes(spark, [])).collect())
    assert judge_captures(captures.limit(0), _changes(spark)).count() == 0


def test_covering_entries(spark):
    row = spark.range(1).select(covering_entries(F.lit("http://a.b.c/d/e/f.html?g=/h/"), 2).alias("e")).first()
    assert row.e == ["a.b.c", "b.c", "c", "a.b.c/d", "a.b.c/d/e"]


def test_folders_are_compared_with_case(spark):
    urls = ["http://OK.org/Games/x", "http://ok.org/games/x", "http://ok.org/Games"]
    captures = spark.createDataFrame([(i, url, _day(3)) for i, url in enumerate(urls)],
                                     "page_id bigint, url string, fetched_at timestamp")
    found = judge_captures(captures, _changes(spark, [("games", " Ok.org/Games/", _day(0), True)])).collect()
    assert {r.page_id: r.entries for r in found} == {0: ["ok.org/Games"], 1: [], 2: ["ok.org/Games"]}


def test_spellings_of_entries(spark):
    urls = ["http://ok.org/games/x", "http://ok.org/games", "http://ok.org/page.html?q", "http://a.full.org/", "http://ok.org/gamesx"]
    captures = spark.createDataFrame([(i, url, _day(3)) for i, url in enumerate(urls)],
                                     "page_id bigint, url string, fetched_at timestamp")
    entries = ["ok.org/games", "ok.org/page.html", "http://Full.org/"]
    found = judge_captures(captures, _changes(spark, [("any", entry, _day(0), True) for entry in entries])).collect()
    assert {r.page_id for r in found if r.blocked} == {0, 1, 2, 3}
