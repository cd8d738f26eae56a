"""Payload repair and flattening on hand-made messages, including broken ones.

All payloads here are made up for the tests.
"""

import json
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorium.functions.payload import repair_json
from sensorium.operators import messages as M
from sensorium.operators import parse as P
from sensorium.schema import FLAT_COLUMNS

BASE = ("{u'name': u'sensor_1', u'active': u'True', u'type': u'Weather', "
        "u'geom': {u'type': u'Point', u'coordinates': [-1.6, 54.9]}, u'sensor_height': 2.0, "
        "u'data': {u'Temperature': {u'meta': {u'units': u'Celsius', u'name': u'Temperature', u'theme': u'Weather'}, "
        "u'data': {u'2017-09-01 00:39:30': 11.5, u'2017-09-01 00:39:31': 11.7}}}, "
        "u'source': {u'fancy_name': u'Roof', u'db_name': u'roof', u'document': None, "
        "u'web_display_name': u'Roof mast', u'third_party': False}}")

EXPECTED = {"active": "True", "type": "Weather", "name": "sensor_1", "coordinates": "[-1.6,54.9]",
            "Temperature": "11.7", "sensor_height": "2.0", "source_name": "Roof", "db_name": "roof",
            "document": "None", "webDisplay": "Roof mast", "third_party": "False"}


def _flat(spark, values):
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset bigint, msg_key string, "
                                     "value string, published_at timestamp")
    return {r.msg_offset: r.asDict() for r in M.flat_records(df).collect()}, df


def _row(**changes):
    row = {c: "no_value" for c in FLAT_COLUMNS}
    row.update(EXPECTED)
    row.update(changes)
    return row


def test_sample_message_flattens(spark):
    got, _ = _flat(spark, ["[" + BASE + "]"])
    assert {c: got[0][c] for c in FLAT_COLUMNS} == _row()


def test_edge_cases(spark):
    cases = {
        "[]": None,
        BASE: _row(),
        BASE.replace("u'Temperature': {", "u'PM10': {u'data': {u'2017-09-01 00:39:30': 1}}, u'Temperature': {"): _row(),
        BASE.replace("u'document': None, ", ""): _row(document="no_value"),
        BASE.replace("{u'2017-09-01 00:39:30': 11.5, u'2017-09-01 00:39:31': 11.7}",
                     "{u't2': 1.5, u't1': 2.5}"): _row(Temperature="2.5"),
        BASE.replace("11.7}", "-3.5}"): _row(Temperature="-3.5"),
        BASE.replace("11.7}", "7}"): _row(Temperature="7"),
        BASE.replace("{u'2017-09-01 00:39:30': 11.5, u'2017-09-01 00:39:31': 11.7}", "{}"):
            _row(Temperature="no_value"),
        BASE.replace("u'sensor_1'", "u\"St Ann's\""): _row(name="St Ann's"),
        BASE.replace("u'Celsius'", "u'\\xb0C'"): _row(),
        BASE.replace("u'type': u'Weather', ", "u'type': u'Weather', u'tags': [u'a', u'b'], "): _row(),
        BASE.replace("u'sensor_height': 2.0", "u'sensor_height': None"): _row(sensor_height="no_value"),
        BASE.replace("u'document': None", "u'document': u'host:8080'"): _row(document="host:8080"),
        BASE.replace("u'Roof mast'", "u'M\\xe9rida \\u2013 mast'"): _row(webDisplay="Mérida – mast"),
        BASE.replace("u'data': {u'Temperature'", "u'data': {u'Rain': 5, u'Temperature'"): _row(),
        BASE.replace("u'data': {u'Temperature'", "u'data': {u'Rain': {u'data': [1, 2]}, u'Temperature'"): _row(),
    }
    values = list(cases)
    got, _ = _flat(spark, values)
    for i, v in enumerate(values):
        want = cases[v]
        if want is None:
            assert i not in got
        else:
            assert {c: got[i][c] for c in FLAT_COLUMNS} == want, v


def test_truncated_and_unreadable_messages_are_quarantined(spark):
    full = "[" + BASE + ", " + BASE + "]"
    bad = [full[:-1], full[: len(full) // 2], full[: len(BASE) + 2], "[1, 2]", "None", "[{u'a': nan}]", None]
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(bad + [full, "[]"])]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset bigint, msg_key string, "
                                     "value string, published_at timestamp")
    readable = {r.msg_offset: r.readable for r in P.parse_messages(df).collect()}
    assert [readable[i] for i in range(len(bad))] == [False] * len(bad)
    assert readable[len(bad)] and readable[len(bad) + 1]


_text = st.text(alphabet=st.characters(min_codepoint=1, max_codepoint=0xFFFF, exclude_categories=("Cs",)),
                max_size=12)
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), _text)
_value = st.recursive(_scalar, lambda c: st.one_of(st.lists(c, max_size=3),
                                                   st.dictionaries(_text, c, max_size=3)), max_leaves=8)


def _py2_repr(x):
    """Python 2 style str(): u'' prefixes on strings."""
    if isinstance(x, str):
        r = repr(x)
        return "u" + r
    if isinstance(x, bool) or x is None or isinstance(x, (int, float)):
        return repr(x)
    if isinstance(x, list):
        return "[" + ", ".join(_py2_repr(v) for v in x) + "]"
    return "{" + ", ".join(f"{_py2_repr(k)}: {_py2_repr(v)}" for k, v in x.items()) + "}"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.dictionaries(_text.filter(lambda k: k not in ("third_party", "document")), _value, max_size=4),
                max_size=3))
def test_repair_round_trips_python_literals(spark, records):
    text = _py2_repr(records)
    df = spark.createDataFrame([(text,)], "value string")
    out = df.select(P.payload.repair_json(F.col("value")).alias("j")).first().j
    assert json.loads(out) == json.loads(json.dumps(records))


def _parsed(spark, *texts):
    rows = [(i, "t", 0, None, text, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_offset long, topic string, topic_partition int, msg_key string, "
                                       "value string, published_at timestamp")


def test_only_one_complete_value_is_readable(spark):
    record = "{u'name': u'a'}"
    texts = {f"[{record}]": True, record: True, "[]": True, f"[{record}] trailing": False, f"[{record}][{record}]": False,
             f"[{record}], 0": False, f"[{record}": False, "[{u'name': u'a": False, "": False, "5": False,
             "[{\"name\": \"a\"}]": True, f"[{record}]]": False, f" [{record}] ": True}
    rows = P.parse_messages(_parsed(spark, *texts)).select("value", "readable").collect()
    assert {r.value: r.readable for r in rows} == texts


def test_characters_beyond_the_first_plane_are_read(spark):
    texts = [r"[{u'name': u'smile \U0001f600 \\U0001f600 \xe9'}]"]
    record = M.message_records(_parsed(spark, *texts)).select("record.name").first()
    assert record.name == "smile \U0001f600 \\U0001f600 é"


def test_text_that_looks_like_a_number_is_no_reading(spark):
    text = ("[{'name': 'a', 'sensor_height': 2.50, 'data': {'Rain': {'data': {'2024-03-04 00:00:00': 1.5e-05, "
            "'2024-03-04 00:00:01': '12.5'}}}}]")
    messages = _parsed(spark, text)
    assert [(r.value) for r in M.reading_candidates(messages).collect()] == [1.5e-05]
    flat = M.flat_records(messages).first()
    assert (flat.Rain, flat.sensor_height) == ("12.5", "2.50")
    assert {r.reading for r in M.series_entries(messages).collect()} == {"1.5e-05", "12.5"}


def test_stored_spelling_is_kept_to_the_source(spark):
    text = ("[{'name': 'a', 'document': None, 'third_party': True, "
            "'source': {'fancy_name': 'x {y}', 'document': None, 'third_party': True}}]")
    out = json.loads(spark.createDataFrame([(text,)], "value string")
                     .select(P.payload.repair_json(F.col("value")).alias("j")).first().j)[0]
    assert (out["document"], out["third_party"]) == (None, True)
    assert (out["source"]["document"], out["source"]["third_party"]) == ("None", "True")
    flat = M.flat_records(_parsed(spark, text, "[{'source': {'db_name': 'd'}}]")).orderBy("msg_offset").collect()
    assert [(r.document, r.third_party) for r in flat] == [("None", "True"), ("no_value", "no_value")]


def test_the_mark_of_numbers_is_kept_in_texts(spark):
    """Icon fonts use the character that marks numbers while a payload is parsed."""
    mark = "\ue000"
    cases = [BASE.replace("u'sensor_1'", f"u'{mark}5'"), BASE.replace("u'sensor_1'", "u'\\ue0005'"),
             BASE.replace("u'Roof mast'", f"u'a{mark}b \"{mark}\"'"),
             BASE.replace("11.7}", f"u'{mark}11.7'}}"), BASE.replace("u'Temperature': {u'meta'", f"u'{mark}x': {{u'meta'")]
    got, df = _flat(spark, cases)
    assert [got[i]["name"] for i in (0, 1)] == [mark + "5"] * 2
    assert got[2]["webDisplay"] == f'a{mark}b "{mark}"'
    assert got[3]["Temperature"] == f"{mark}11.7"
    readings = M.readings_long(df.where("msg_offset >= 3")).collect()
    assert sorted((r.metric, r.value) for r in readings) == [("Temperature", 11.5), (f"{mark}x", 11.5), (f"{mark}x", 11.7)]


def test_escapes_that_only_python_knows_are_read(spark):
    names = [r"\101\x41\60", r"\a\v\b\f", r"\d\%", "a\\\nb", r"\\101", r"\\\101", r"\0", r"\U0001F600\1012"]
    got, _ = _flat(spark, [BASE.replace("sensor_1", name) for name in names])
    assert [got[i]["name"] for i in range(len(names))] == ["AA0", "\a\v\b\f", "\\d\\%", "ab", "\\101", "\\A", "\0", "\U0001F600A2"]


def test_stored_spelling_past_nested_objects(spark):
    source = "u'source': {u'a': {u'third_party': True, u'b': {u'c': u'}'}}, u'd': {}, "
    value = BASE.replace("u'source': {", source)
    out = spark.createDataFrame([(value,)], "value string").select(repair_json(F.col("value"))).first()[0]
    read = json.loads(out)["source"]
    assert (read["third_party"], read["document"], read["a"]["third_party"]) == ("False", "None", True)


def test_time_to_read_a_payload_grows_with_its_length(spark):
    """One message of 40,000 strings and numbers takes seconds. A look at the whole text for each would take minutes."""
    series = ", ".join(f"u'reading {i} of \\xb0C': {i}.50" for i in range(40_000))
    value = BASE.replace("u'2017-09-01 00:39:31': 11.7", series)
    began = time.monotonic()
    got, _ = _flat(spark, [value])
    assert time.monotonic() - began < 20
    assert got[0]["Temperature"] == "39999.50"


def test_literals_and_quotes_are_told_from_those_in_texts(spark):
    record = {"a": 'say "True", "None": 5, and "10L"', "b": "it's", "c": "x: 5, y: None}", "d": '"', "e": "\\", "f": 'u"', "g": "Menu"}
    text = ("[{'big': 10L, 'list': [10L, True, None, -2], 'no': False, " + repr(record)[1:-1] + ", u'h': u'\\\\', u'i': u'\"\\'\"'}]")
    out = spark.createDataFrame([(text,)], "value string").select(repair_json(F.col("value"))).first()[0]
    assert json.loads(out) == [{"big": 10, "list": [10, True, None, -2], "no": False, **record, "h": "\\", "i": "\"'\""}]
