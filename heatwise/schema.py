"""Schemas of the plant's tables, and the keys and sort orders shared by all operators."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

UNIT_KEY = ["unit_id"]
HEAT_KEY = ["unit_id", "heatid"]
MODEL_HEAT_KEY = ["model_version", "unit_id", "heatid"]

# Timestamps are not unique, so ingestion order is the tiebreaker.
READING_ORDER = ["datetime", "id"]
PREDICTION_ORDER = ["datetime", "log_id"]

_WHOLE = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENTS = _build_schema(
    id=_WHOLE,
    unit_id=_WHOLE,
    heatid=_WHOLE,
    datetime=_TIME,
    datetime_corrected=_TIME,
    end_t=_NUMBER,
    gas1=_NUMBER,
)
CSV_UPLOADS = _build_schema(
    upload_id=_WHOLE,
    unit_id=_WHOLE,
    file_name=_TEXT,
    received_at=_TIME,
    file_text=_TEXT,
)
RAW_READINGS = _build_schema(
    row_id=_WHOLE,
    unit_id=_WHOLE,
    received_at=_TIME,
    heatid=_TEXT,
    datetime=_TEXT,
    gas1=_TEXT,
    end_t=_TEXT,
    remark=_TEXT,
)
PREDICTION_REQUESTS = _build_schema(
    request_id=_WHOLE, unit_id=_WHOLE, received_at=_TIME, payload=_TEXT
)
PREDICTION_LOG = _build_schema(
    log_id=_WHOLE,
    model_version=_TEXT,
    unit_id=_WHOLE,
    heatid=_WHOLE,
    datetime=_TIME,
    pred=_NUMBER,
)
HEAT_PICKS = _build_schema(list_name=_TEXT, unit_id=_WHOLE, heatid=_WHOLE)
STOP_TEMPERATURES = _build_schema(
    probe_id=_WHOLE,
    unit_id=_WHOLE,
    heatid=_WHOLE,
    mode_no=IntegerType(),
    datetime=_TIME,
    temperature=_NUMBER,
)

TABLES = {
    "measurements": MEASUREMENTS,
    "csv_uploads": CSV_UPLOADS,
    "raw_readings": RAW_READINGS,
    "prediction_requests": PREDICTION_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "heat_picks": HEAT_PICKS,
    "stop_temperatures": STOP_TEMPERATURES,
}
