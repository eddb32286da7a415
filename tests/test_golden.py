"""Hand-computed fixture: 15 visits, each pinning one rule of the report.

All people, numbers and addresses are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnaround.plans import discharge, recipients
from turnaround.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime

VISITS = [
    # admission, patient, station, bed, service, doctor, discharge date, time, stay, status, care, disposition
    (1, "P01", "U00 ", "B1", "MED ", 1, D(2024, 3, 1), "10:02:10", 3, "3", "I", "A1"),
    (2, "P02", "U00", "B2", "MED", 1, D(2024, 3, 1), "09:00:00", 2, "2", "I", "A2"),
    (3, "P03", "U00", "B3", "SUR", 9, D(2024, 3, 1), "12:00:00", 5, "3", "I", "A1"),
    (4, "P99", "U11", "B4", "PED", 2, D(2024, 3, 1), "14:00:00", 1, "3", "I", "A1"),
    (5, "P05", "U12", "B5", "PED", 2, D(2024, 3, 1), None, 4, "3", "I", "A1"),
    (6, "P06", "U14", "B6", "MED", 1, D(2024, 3, 1), "16:00:00", 40, "3", "I", "A1"),
    (7, "P07", "U01", "B7", "MED", 1, D(2024, 3, 1), "11:00:00", 1, "3", "I", "A1"),
    (8, "P07", "U01", "B7", "MED", 1, D(2024, 3, 1), "11:00:00", 1, "3", "I", "A1"),
    (9, "P01", "U02", "B9", "MED", 1, D(2024, 3, 2), "00:00:00", 1, "3", "I", "A1"),
    (10, "P01", "U02", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "1", "I", "A1"),
    (11, "P01", "U02", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "3", "O", "A1"),
    (12, "P01", "U17", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "3", "I", "A1"),
    (13, "P01", "U02", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "3", "I", "D1"),
    (14, "P01", "U02", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "3", "I", "C1"),
    (15, "P01", "U02", "B9", "MED", 1, D(2024, 3, 1), "10:00:00", 1, "3", "I", None),
]
PATIENTS = [
    ("P01", " Ann ", "One  "), ("P02", "Bo", "O'Two"), ("P03", "Cy", "<Three>&"),
    ("P05", "Ed", "Five"), ("P06", "Flo", "Six"), ("P07", "Gil", "Seven"),
]
DOCTORS = [(1, "Doc A  "), (2, "Doc B")]
ORDERS = [
    (1, 1, "P01", "DISCHARGE PATIENT", "COMP", TS(2024, 3, 1, 8, 0, 0)),
    (2, 1, "P01", "Discharge Patient ", "auc1", TS(2024, 3, 1, 10, 0, 50)),
    (3, 2, "P02", "discharge patient  today", "AUC3", TS(2024, 2, 29, 22, 0, 0)),
    (4, 3, "P03", "DISCHARGE PATIENT", "COMP", TS(2024, 3, 1, 11, 59, 0)),
    (5, 3, "P03", "DISCHARGE PATIENT", "AUA2", TS(2024, 3, 1, 12, 30, 30)),
    (6, 4, "P99", "DISCHARGE PATIENT HOME", "COMP", TS(2024, 3, 1, 9, 0, 0)),
    (7, 4, "P99", "DISCHARGE PATIENT", "CANC", TS(2024, 3, 1, 9, 0, 0)),
    (8, 4, "P01", "DISCHARGE PATIENT", "COMP", TS(2024, 3, 1, 9, 0, 0)),
    (9, 5, "P05", "DISCHARGE PATIENT", "COMP", TS(2024, 3, 1, 7, 0, 0)),
    (10, 6, "P06", "DISCHARGE PATIENT", "COMP", TS(2024, 2, 1, 16, 0, 0)),
]


def _route(k):
    r = k if k < 11 else (11 if k < 14 else 12)
    return (f"U{k:02d}", f"R{r:02d}", f"unit{r}@example.org" + (";lead@example.org" if r % 2 == 0 else ""))


ROUTES = [_route(k) for k in range(16)]

SCHEDULES = [(1, "DAILY", 1), (2, "DAILY", 0), (3, "OTHER", 1), (4, "DAILY", 1)]
SUBSCRIPTIONS = [(1, "ann"), (1, "bo"), (2, "cy"), (3, "di"), (4, "ann"), (4, None), (5, "ed")]

EXPECTED_DETAIL = [
    ("U00", "B2", "MED", "P02", "Bo", "O'Two", "Doc A", "2024-02-29", "22.00.00", "2024-03-01", "09.00.00", 660, 2),
    ("U00", "B1", "MED", "P01", "Ann", "One", "Doc A", "2024-03-01", "10.00.50", "2024-03-01", "10.02.10", 1, 3),
    ("U01", "B7", "MED", "P07", "Gil", "Seven", "Doc A", None, None, "2024-03-01", "11.00.00", None, 1),
    ("U00", "B3", "SUR", "P03", "Cy", "<Three>&", None, "2024-03-01", "12.30.30", "2024-03-01", "12.00.00", -30, 5),
    ("U11", "B4", "PED", "P99", None, None, "Doc B", None, None, "2024-03-01", "14.00.00", None, 1),
    ("U14", "B6", "MED", "P06", "Flo", "Six", "Doc A", "2024-02-01", "16.00.00", "2024-03-01", "16.00.00", 41760, 40),
    ("U12", "B5", "PED", "P05", "Ed", "Five", "Doc B", "2024-03-01", "07.00.00", "2024-03-01", None, None, 4),
]

EXPECTED_SUMMARY = {
    ("R00", 3, "06:50", "10:20", 210.33),
    ("R01", 1, None, "11:00", None),
    ("R11", 2, "07:00", "14:00", None),
    ("R12", 1, "16:00", "16:00", 41760.0),
}

RUN_DATE = "2024-03-02"


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    visits = [(a, p, s, b, sv, doc, None, dd, t, los, st, ct, disp, TS(2024, 3, 2)) for a, p, s, b, sv, doc, dd, t, los, st, ct, disp in VISITS]
    visits = [(a, p, s, b, sv, doc, D(2024, 2, 1), dd, t, los, st, ct, disp, u) for a, p, s, b, sv, doc, _, dd, t, los, st, ct, disp, u in visits]
    data = {
        "visits": visits,
        "patients": [(p, f, l, None) for p, f, l in PATIENTS],
        "doctors": DOCTORS,
        "care_orders": [(o, a, p, n, s, ts, None) for o, a, p, n, s, ts in ORDERS],
        "routes": ROUTES,
        "schedules": SCHEDULES,
        "schedule_recipients": SUBSCRIPTIONS,
        "visit_changes": [],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_detail_matches_hand_computed_rows(spark, golden_dir):
    got = discharge.discharge_detail(spark, golden_dir, RUN_DATE).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(EXPECTED_DETAIL, key=repr)


def test_detail_order_is_discharge_time_nulls_last(spark, golden_dir):
    got = discharge.sorted_discharge_detail(spark, golden_dir, RUN_DATE).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 8))
    assert [r.patient_id for r in got] == [r[3] for r in EXPECTED_DETAIL]


def test_summary_matches_hand_computed_averages(spark, golden_dir):
    got = {tuple(r) for r in discharge.discharge_summary(spark, golden_dir, RUN_DATE).collect()}
    assert got == EXPECTED_SUMMARY


def test_outbox_has_one_message_per_nonempty_report(spark, golden_dir):
    out = {r.report_name: r for r in discharge.discharge_outbox(spark, golden_dir, RUN_DATE).collect()}
    assert set(out) == {"R00", "R01", "R11", "R12"}
    r00 = out["R00"]
    assert r00.subject == "R00 - 2024-03-02"
    assert r00.recipients == "discharge-audit@example.org;unit0@example.org;lead@example.org"
    assert r00.content_type == "text/html;charset=utf-8"
    body = r00.body
    assert "\n" not in body and "\r" not in body
    assert body.index("O'Two") < body.index(">One<") < body.index("&lt;Three&gt;&amp;")
    assert "<td>None</td>" in body and "<td>22:00</td>" in body
    assert body.endswith("<br>Average Order Time: 06:50<br>Average Discharge Time: 10:20")
    assert "Average Order Time" not in out["R01"].body


def test_preview_redirects_and_names_recipients(spark, golden_dir):
    rows = discharge.outbox_preview(spark, golden_dir, RUN_DATE, skip=("R01",), redirect_to="t@example.org").collect()
    assert {r.report_name for r in rows} == {"R00", "R11", "R12"}
    for r in rows:
        assert r.recipients == "t@example.org"
        assert r.body.startswith("This report would go to: discharge-audit@example.org;unit")


def test_recipient_lookup_keeps_repeats_and_nulls(spark, golden_dir):
    got = sorted(
        (r.recipient for r in recipients.recipient_lookup(spark, golden_dir, "DAILY", "example.org").collect()),
        key=lambda x: (x is None, x),
    )
    assert got == ["ann@example.org", "ann@example.org", "bo@example.org", None]


def test_project_lists_are_sorted_and_distinct(spark, golden_dir):
    got = {r.project_code: (r.recipients, r.n_addresses) for r in recipients.project_recipient_lists(spark, golden_dir).collect()}
    assert got == {"DAILY": ("ann@example.org;bo@example.org", 2), "OTHER": ("di@example.org", 1)}


def test_report_bodies_and_patient_lists(spark, golden_dir):
    lists = {r.report_name: r.patient_ids for r in discharge.report_patient_lists(spark, golden_dir, RUN_DATE).collect()}
    assert lists["R00"] == ["P02", "P01", "P03"]
    assert lists["R11"] == ["P99", "P05"]
    bodies = {r.report_name: r for r in discharge.html_report_bodies(spark, golden_dir, RUN_DATE).collect()}
    assert bodies["R12"].order_line == "Average Order Time: 16:00"
    assert bodies["R01"].order_line is None and bodies["R01"].n_rows == 1


def test_html_rows_escape_and_print_none(spark, golden_dir):
    rows = {r.position: r for r in discharge.html_detail_rows(spark, golden_dir, RUN_DATE).collect()}
    cy = rows[4]
    assert cy.cells[5] == "&lt;Three&gt;&amp;" and cy.cells[6] == "None"
    assert cy.cells[8] == "12:30" and cy.cells[11] == "-30"
    assert cy.html.count("<td>") == 13
