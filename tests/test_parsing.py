"""The edge-line parsing rule, including malformed lines, under both ANSI settings."""

from __future__ import annotations

import pytest

from replygraph.sources import lines as ln

# Made-up raw lines covering each parsing case, with the expected endpoints and time.
CASES = [
    ("1 2 1217567877", 1, 2, 1217567877),
    ("7", 7, None, None),
    ("x 2", None, 2, None),
    ("1  2 5", 1, None, 2),
    ("1\t2", None, None, None),
    ("", None, None, None),
    ("1.9 2", None, 2, None),
    ("3000000000 2 10", 3000000000, 2, 10),
    ("+012 -3 7", 12, -3, 7),
    ("1 2 3\r", 1, 2, 3),
    (" 1 2", None, 1, 2),
    ("1,2,3", None, None, None),
    ("99999999999999999999 2 3", None, 2, 3),
    ("١٢ 2 3", None, 2, 3),
    ("１ 2 3", None, 2, 3),
    ("n/a 2 3", None, 2, 3),
    ("1 2 3 extra tokens", 1, 2, 3),
    ("# comment", None, None, None),
    ("1 2 +", 1, 2, None),
    ("-9223372036854775808 9223372036854775807 0", -9223372036854775808, 9223372036854775807, 0),
    ("9223372036854775808 1 0", None, 1, 0),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_rule(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.createDataFrame([(c[0],) for c in CASES], "value string")
        tagged = lines.selectExpr("'a2q_lines' AS source", "'answer' AS edge_type", "value")
        got = {r.value: r for r in ln.classify_lines(tagged).collect()}
        for value, f, t, secs in CASES:
            row = got[value]
            assert (row.from_node, row.to_node) == (f, t), value
            assert (row.ts is None) == (secs is None), value
            if secs is not None:
                assert int(row.ts.timestamp()) == secs, value
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_reasons(spark):
    lines = spark.createDataFrame([("1 2 3",), ("x 2 3",), ("1 x 3",), ("1 2",), ("x",), ("",)], "value string")
    tagged = lines.selectExpr("'c2q_lines' AS source", "'comment-on-question' AS edge_type", "value")
    reasons = {r.value: r.reason for r in ln.classify_lines(tagged).collect()}
    assert reasons == {"1 2 3": None, "x 2 3": "from", "1 x 3": "to", "1 2": "time", "x": "several", "": "several"}


def test_line_quality_counts_repeats(spark):
    lines = spark.createDataFrame([("1 2 3",), ("1 2 3",), ("bad",), ("4 5",)], "value string")
    tagged = lines.selectExpr("'a2q_lines' AS source", "'answer' AS edge_type", "value")
    row = ln.line_quality(tagged).first()
    assert (row.n_lines, row.n_valid, row.n_bad_from, row.n_bad_to, row.n_bad_time, row.n_repeats) == (4, 2, 1, 1, 2, 1)


def test_read_edge_list_from_text(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("1 2 100\n3 4\nbad line\n")
    rows = sorted(ln.read_edge_list(spark, str(path)).collect(), key=str)
    assert [(r.from_node, r.to_node) for r in rows] == sorted([(1, 2), (3, 4), (None, None)], key=str)


def test_other_separators_leave_spaces_in_tokens(spark, tmp_path):
    path = tmp_path / "edges.csv"
    path.write_text("1 2,3\n4,5\n")
    rows = {(r.from_node, r.to_node) for r in ln.read_edge_list(spark, str(path), sep=",").collect()}
    assert rows == {(None, 3), (4, 5)}


def test_a_time_is_judged_as_a_number(spark):
    lines = spark.createDataFrame([("1 2 9223372036854775807",), ("1 2 9223372036854775808",)], "value string")
    tagged = lines.selectExpr("'a2q_lines' AS source", "'answer' AS edge_type", "value")
    assert [r.reason for r in ln.classify_lines(tagged, time="seconds").orderBy("value").collect()] == [None, "time"]
    assert [r.reason for r in ln.classify_lines(tagged).collect()] == ["time", "time"]
    assert ln.line_quality(tagged).first().n_bad_time == 1
