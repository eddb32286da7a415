"""Declared schemas of the hospital tables.

Reading with a declared schema (rather than inferring it) keeps every job's
types fixed and lets a malformed feed fail at the scan instead of deep in a
plan.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The twelve columns that a visit change carries after admission_id.
VISIT_BODY = [
    ("patient_id", _S), ("station", _S), ("bed", _S), ("service", _S), ("doctor_id", _L),
    ("admit_date", _D), ("discharge_date", _D), ("discharge_time", _S), ("length_of_stay", _I),
    ("visit_status", _S), ("care_type", _S), ("disposition", _S),
]
VISIT_BODY_COLUMNS = [name for name, _ in VISIT_BODY]

VISITS = _schema(("admission_id", _L), *VISIT_BODY, ("updated_ts", _TS))
VISIT_CHANGES = _schema(
    ("change_id", _L), ("admission_id", _L), ("op", _S), ("change_ts", _TS), ("received_ts", _TS), *VISIT_BODY
)
CARE_ORDERS = _schema(
    ("order_id", _L), ("admission_id", _L), ("patient_id", _S), ("order_name", _S),
    ("order_status", _S), ("entered_ts", _TS), ("order_comment", _S),
)
PATIENTS = _schema(("patient_id", _S), ("first_name", _S), ("last_name", _S), ("birth_date", _D))
DOCTORS = _schema(("doctor_id", _L), ("doctor_name", _S))
ROUTES = _schema(("station", _S), ("report_name", _S), ("recipients", _S))
SCHEDULES = _schema(("id", _L), ("project_code", _S), ("enabled", _I))
SCHEDULE_RECIPIENTS = _schema(("schedule_id", _L), ("recipient", _S))

MESSAGE_LOG = _schema(("log_id", _L), ("run_date", _D), ("report_name", _S), ("event", _S), ("recipient", _S), ("logged_ts", _TS))

SCHEMAS = {
    "visits": VISITS,
    "visit_changes": VISIT_CHANGES,
    "care_orders": CARE_ORDERS,
    "patients": PATIENTS,
    "doctors": DOCTORS,
    "routes": ROUTES,
    "schedules": SCHEDULES,
    "schedule_recipients": SCHEDULE_RECIPIENTS,
    "message_log": MESSAGE_LOG,
}
