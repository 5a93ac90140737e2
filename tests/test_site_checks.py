"""Correction lists on small registry rows made up for the test."""

import datetime as dt

from riskloom.operators.site_checks import faulty_entries
from riskloom.plans.site_jobs import write_site_lists
from riskloom.sources.registry import REGISTRY_SCHEMA

SOUND = {
    "age": 60.0, "gender": "F", "wcc": 7.0, "hb": 130.0, "haematocrit": 0.4, "platelets": 250.0, "creatinine": 80.0, "urea": 5.0,
    "sodium": 140.0, "albumin": "40", "inr": " 1.0 ", "drg_code": "G01", "icd_prim_code": "C18", "schedule_priority": "Elective", "bmi": 25.0,
    "date_of_hospital_admission": "10/02/23 08:00", "redcap_data_access_group": "",
}


def _export(spark, rows):
    day = lambda n: dt.datetime(2024, 1, n)
    return spark.createDataFrame(
        [tuple({"record_id": key, "redcap_event_name": event, "exported_at": day(n), **values}.get(f.name) for f in REGISTRY_SCHEMA.fields)
         for key, event, n, values in rows], REGISTRY_SCHEMA)


def test_lists_hold_every_faulty_entry_once(spark, tmp_path):
    index, later, site = "index_surgery_arm_1", "6months_arm_1", "redcap_data_access_group"
    faulty = SOUND | {site: "North", "age": float("nan"), "hb": 20.0, "albumin": "NA", "inr": "<1", "bmi": None, "gender": "", "potassium": " "}
    export = _export(spark, [
        (1, index, 1, faulty), (1, index, 1, faulty),
        (1, later, 2, {site: "South", "readmission_date": "1/2/23 8:05", "readmission_date_2": "31/02/23 08:00", "readmission_date_3": "11/02/23 08:00",
                       "readmission_date_4": ""}),
        (2, index, 1, SOUND | {"sodium": 999.0}), (2, index, 3, SOUND),  # corrected by a later export
        (3, index, 1, SOUND | {"sodium": 999.0, "optout_baseline": 1}),
        (4, later, 1, {site: "South", "readmission_date": "unknown"}),  # no index visit
        (5, index, 1, SOUND | {"date_of_hospital_admission": "10/02/2023 08:00"}),
    ])
    got = sorted(map(tuple, write_site_lists(faulty_entries(export), str(tmp_path / "lists")).collect()), key=str)
    assert got == sorted([
        ("North", 1, index, "age", "missing", None), ("North", 1, index, "albumin", "missing", None),
        ("North", 1, index, "hb", "out_of_range", "20.0"), ("North", 1, index, "inr", "unreadable", "<1"),
        ("North", 1, index, "potassium", "unreadable", " "),
        ("South", 1, later, "readmission_date", "before_admission", "1/2/23 8:05"),
        ("South", 1, later, "readmission_date_2", "unreadable", "31/02/23 08:00"),
        ("", 5, index, "date_of_hospital_admission", "unreadable", "10/02/2023 08:00"),
    ], key=str)
    assert {p.name for p in (tmp_path / "lists").glob("list=*")} == {"list=North", "list=South", "list=__HIVE_DEFAULT_PARTITION__"}
