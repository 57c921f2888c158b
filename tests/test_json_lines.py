from tidemark.sources.json_lines import parse_lines

FIELDS = ["play_id", "user_id", "ms_played", "geo"]

# Lines made up for the test, covering the dirt a drop can carry.
LINES = [
    (1, '{"play_id":"p1","user_id":"u1","ms_played":"180000"}'),
    (2, '{"play_id":"p2","ms_played":180000,"user_id":true,"geo":{"lat": 1, "tags":[1, 2]}}'),
    (3, '{"play_id":"p3","user_id":null}'),
    (4, '{"Play_ID":"p4","user_id":"u4"}'),
    (5, '{"play_id":"caf\\u00e9","user_id":"u5","app_version":"1.2"}'),
    (6, '{"play_id":"p6","user_id":"u6"'),
    (7, '[{"play_id":"p7"}]'),
    (8, '"just text"'),
    (9, "ERROR upstream timeout"),
    (10, ""),
    (11, "   "),
    (12, '{"play_id":"p12"} trailing'),
    (13, '  {"play_id":"p13"}  '),
    (14, "123"),
    (15, '{"play_id":" padded "}'),
    (16, '{"play_id":"p16","_corrupt_record":"x"}'),
    (17, "{'play_id':'p17'}"),
]


def parsed(spark):
    df = spark.createDataFrame(LINES, "line_no long, line string")
    rows = parse_lines(df, FIELDS, keep=["line_no"]).collect()
    return {r.line_no: r for r in rows}


def test_blank_lines_give_no_row(spark):
    rows = parsed(spark)
    assert 10 not in rows and 11 not in rows
    assert len(rows) == len(LINES) - 2


def test_values_keep_text_or_compact_json(spark):
    rows = parsed(spark)
    assert (rows[1].play_id, rows[1].user_id, rows[1].ms_played) == ("p1", "u1", "180000")
    assert rows[2].ms_played == "180000"
    assert rows[2].user_id == "true"
    assert rows[2].geo == '{"lat":1,"tags":[1,2]}'
    assert rows[3].user_id is None and rows[3]._corrupt_record is None
    assert rows[5].play_id == "café"
    assert rows[15].play_id == " padded "
    assert rows[13].play_id == "p13"
    assert rows[16].play_id == "p16" and rows[16]._corrupt_record is None


def test_names_match_exactly(spark):
    rows = parsed(spark)
    assert rows[4].play_id is None and rows[4].user_id == "u4"
    assert rows[4]._corrupt_record is None


def test_unreadable_lines_keep_their_text(spark):
    rows = parsed(spark)
    for n in (6, 7, 8, 9, 12, 14, 17):
        r = rows[n]
        assert r._corrupt_record == dict(LINES)[n], n
        assert all(getattr(r, f) is None for f in FIELDS), n


def test_only_one_strict_object_per_line_is_read(spark):
    """Made-up broken lines keep their text; numbers keep their digits."""
    bad = ['{"user_id":"a"}{"user_id":"b"}', '{"user_id":"a"} x}', '{"user_id":NaN}', '{"user_id":"a"},{"b":1}', '[{"user_id":"a"}]']
    good = {'{"user_id":12345678901234567890.12345}': "12345678901234567890.12345", ' {"user_id":"1.5e3"}\t': "1.5e3", '{"user_id":7}': "7"}
    df = spark.createDataFrame([(x,) for x in [*bad, *good]], "line string")
    got = parse_lines(df, ["user_id"]).collect()
    assert [r._corrupt_record for r in got] == [*bad, None, None, None]
    assert [r.user_id for r in got] == [None] * len(bad) + list(good.values())


def test_numbers_keep_their_spelling_at_any_depth(spark):
    """Made-up values whose digits a double cannot hold, next to strings that look like numbers."""
    values = {
        '{"x" : 12345678901234567890.12345, "a":[1.50, -0, 1E+400,{"y":0.1000}]}':
            '{"x":12345678901234567890.12345,"a":[1.50,-0,1E+400,{"y":0.1000}]}',
        "1.50": "1.50", "-0.0": "-0.0", "1e5": "1e5",
        '"a, 5.10 and \\\\\\" : 7.0, \\\\\\\\"': 'a, 5.10 and \\" : 7.0, \\\\',
        '[ "1.0" , 2.0 ]': '["1.0",2.0]', "[]": "[]", "true": "true",
    }
    values = {k.replace('\\\\\\"', '\\"').replace("\\\\\\\\", "\\\\"): v for k, v in values.items()}
    long = ", 1.0 \\\"" * 4000
    lines = [f'{{"user_id": {v}, "ms_played":7.10}}' for v in values] + [f'{{"user_id":"{long}","ms_played":7.10}}']
    got = parse_lines(spark.createDataFrame([(x,) for x in lines], "line string"), ["user_id", "ms_played"]).collect()
    assert [r._corrupt_record for r in got] == [None] * len(lines)
    assert {r.ms_played for r in got} == {"7.10"}
    import json

    want = [json.loads(k) if k.startswith('"') else v for k, v in values.items()] + [json.loads(f'"{long}"')]
    assert [r.user_id for r in got] == want


def test_broken_numbers_stay_corrupt(spark):
    """Made-up lines that only look like JSON because of their numbers."""
    bad = ['{"user_id":01}', '{"user_id":1.}', '{"user_id":.5}', '{"user_id":+5}', '{5:1}', '{"user_id":1 2}', '{"user_id":1.5.2}', '{"user_id":--1}', "7"]
    got = parse_lines(spark.createDataFrame([(x,) for x in bad], "line string"), ["user_id"]).collect()
    assert [r._corrupt_record for r in got] == bad
