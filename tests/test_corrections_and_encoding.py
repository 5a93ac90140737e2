"""Corrections between exports, and encoding of detected columns, on small tables made up for the tests."""

import datetime as dt

from riskloom.operators import transform
from riskloom.plans.registry_jobs import corrections


def test_corrections_compare_successive_versions(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    nan = float("nan")
    rows = [
        (1, "a", day(1), "S1", None, 1.0), (1, "a", day(2), "S1", "x", nan), (1, "a", day(2), "S1", "x", nan),
        (1, "a", day(3), "S2", "X", None), (1, "b", day(4), "S1", "y", 2.0), (2, "a", day(1), None, "", 1.0), (2, "a", day(5), None, None, 1.0),
    ]
    table = spark.createDataFrame(
        rows, "record_id long, redcap_event_name string, exported_at timestamp, redcap_data_access_group string, note string, hb double")
    got = {tuple(r) for r in corrections(table).collect()}
    assert got == {
        ("S1", "note", 1, 1, 0, 0), ("S1", "hb", 1, 0, 1, 0),
        ("S2", "redcap_data_access_group", 1, 0, 0, 1), ("S2", "note", 1, 0, 0, 1), (None, "note", 1, 0, 1, 0),
    }


def test_encoding_of_two_and_more_values(spark):
    rows = [(3, "b", 10.0, None, 1), (1, None, 9.0, None, 2), (2, "B", float("nan"), None, 2), (4, "b", 2.5, None, 3)]
    table = spark.createDataFrame(rows, "record_id long, two string, many double, none string, whole int")
    got = {(r[0], r[1]): tuple(r)[2:] for r in transform.encode_values(table, ["two", "many", "none", "whole"]).collect()}
    assert [got[k, "two"] for k in (1, 2, 3, 4)] == [("binary", None, None), ("binary", None, 0), ("binary", None, 1), ("binary", None, 1)]
    assert [got[k, "many"] for k in (1, 2, 3, 4)] == [("one_hot", "9", 1), ("one_hot", None, 1), ("one_hot", "10", 1), ("one_hot", "2.5", 0)]
    assert {got[k, "none"] for k in (1, 2, 3, 4)} == {("one_hot", None, 0)}
    assert [got[k, "whole"] for k in (1, 2, 3, 4)] == [("one_hot", "2", 1), ("one_hot", "2", 1), ("one_hot", "1", 0), ("one_hot", "3", 1)]
