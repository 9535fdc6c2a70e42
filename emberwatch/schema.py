"""Column names and schemas of the workforce tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMPLOYEE_ID = "employee_id"
DESIGNATION = "designation"
WORKLOAD = "resource_allocation"
FATIGUE = "mental_fatigue_score"
BURN_RATE = "burn_rate"

CATEGORIES = ("gender", "company_type", "wfh_setup_available")
ATTRIBUTES = (*CATEGORIES, DESIGNATION)
MEASURES = (WORKLOAD, FATIGUE, BURN_RATE)
NUMERIC_FEATURES = (DESIGNATION, WORKLOAD, FATIGUE)
FEATURES = (*CATEGORIES, *NUMERIC_FEATURES)

ACTUAL = "actual_risk"
PREDICTED = "predicted_risk"
PROBABILITY = "burnout_probability"


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_IDENTITY = _fields(employee_id=StringType(), date_of_joining=DateType())
_ATTRIBUTES = _fields(
    gender=StringType(),
    company_type=StringType(),
    wfh_setup_available=StringType(),
    designation=IntegerType(),
)
_MEASURES = _fields(
    resource_allocation=DecimalType(3, 1),
    mental_fatigue_score=DecimalType(3, 1),
    burn_rate=DecimalType(3, 2),
)

WORKFORCE_RAW = StructType(_IDENTITY + _ATTRIBUTES + _MEASURES)

WORKFORCE_CLEAN = StructType(
    _IDENTITY
    + _fields(joining_month=StringType())
    + _ATTRIBUTES
    + _MEASURES
    + _fields(risk=StringType())
)

WORKFORCE_CHANGES = StructType(
    _fields(change_id=LongType(), changed_at=TimestampType(), is_deleted=BooleanType())
    + WORKFORCE_RAW.fields
)

SOURCE_LINES = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

CHECKINS = StructType(
    _fields(
        checkin_id=LongType(),
        employee_id=StringType(),
        taken_at=TimestampType(),
        received_at=TimestampType(),
    )
    + _MEASURES
    + _fields(remark=StringType())
)

SCORE_LOG = StructType(
    _fields(
        score_id=LongType(),
        model_name=StringType(),
        employee_id=StringType(),
        scored_at=TimestampType(),
        probability=DoubleType(),
    )
)

ENROLMENTS = StructType(
    _fields(
        enrolment_id=LongType(),
        employee_id=StringType(),
        program_name=StringType(),
        started_on=DateType(),
    )
)

PREDICTIONS = StructType(
    _fields(
        employee_id=StringType(),
        actual_risk=IntegerType(),
        predicted_risk=IntegerType(),
        burnout_probability=DoubleType(),
    )
)

INPUT_TABLES = {
    "workforce_raw": WORKFORCE_RAW,
    "workforce_changes": WORKFORCE_CHANGES,
    "source_lines": SOURCE_LINES,
    "checkins": CHECKINS,
    "score_log": SCORE_LOG,
    "enrolments": ENROLMENTS,
}
