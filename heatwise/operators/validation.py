"""Validate readings and requests. Invalid rows are flagged with a reason instead of failing the job."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.cells import (
    is_blank,
    is_blank_or_nan,
    parse_number,
    parse_time,
    parse_whole_number,
)
from heatwise.functions.clock import corrected_time, truncate_to_second
from heatwise.functions.numbers import is_finite
from heatwise.functions.text import parse_json_object
from heatwise.schema import MEASUREMENTS, UNIT_KEY
from heatwise.session import add_optimizer_barrier, repartition_across_cores

# Parser for each reading column. Validation errors are reported in this order.
CELL_PARSERS = {
    "unit_id": parse_whole_number,
    "heatid": parse_whole_number,
    "datetime": parse_time,
    "end_t": parse_number,
    "gas1": parse_number,
}
OPTIONAL_CELLS = {"end_t"}
REQUEST_FIELDS = ("gas1", "datetime", "heatid")


def validate_raw_readings(df: DataFrame) -> DataFrame:
    """Parse the string columns of raw readings into the ``typed`` struct and add rejection ``reasons``.

    Reasons look like ``heatid:invalid,gas1:missing`` and are empty for a valid row.
    """
    string_cols = [name for name in CELL_PARSERS if (name, "string") in df.dtypes]

    def build_error_column(name: str) -> Column:
        is_invalid = F.col("typed")[name].isNull()
        if name in OPTIONAL_CELLS:
            is_invalid &= ~is_blank_or_nan(name)
        return F.when(
            is_invalid,
            F.when(is_blank(name), f"{name}:missing").otherwise(f"{name}:invalid"),
        )

    typed = F.struct(*[CELL_PARSERS[name](name).alias(name) for name in string_cols])
    parsed = add_optimizer_barrier(df.withColumn("typed", typed), "typed")
    return parsed.withColumn(
        "reasons", F.concat_ws(",", *map(build_error_column, string_cols))
    )


def is_valid_row() -> Column:
    """Return a predicate matching the valid rows from :func:`validate_raw_readings`."""
    return F.col("reasons") == ""


def select_valid_readings(
    validated: DataFrame, plant: Plant = DEFAULT_PLANT
) -> DataFrame:
    """Return the valid rows from :func:`validate_raw_readings`, with typed columns and a corrected timestamp."""
    return (
        validated.filter(is_valid_row())
        .withColumns(
            {
                name: F.col("typed")[name]
                for name in validated.schema["typed"].dataType.names
            }
        )
        .withColumn("datetime_corrected", corrected_time("datetime", plant))
        .drop("typed", "reasons")
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`validate_raw_readings`, with their raw values and rejection reasons."""
    return validated.filter(~is_valid_row()).drop("typed")


def measurement_error_columns() -> dict[str, Column]:
    """Map each typed reading column to an error expression, null if valid. A NaN temperature is valid (unmeasured)."""

    def build_error_column(field: StructField) -> Column:
        value = F.col(field.name)
        is_optional = field.name in OPTIONAL_CELLS
        is_invalid = (
            ~is_finite(value) if field.dataType == DoubleType() else F.lit(False)
        )
        if is_optional:
            return F.when(is_invalid & ~F.isnan(value), f"{field.name}:invalid")
        return F.when(value.isNull(), f"{field.name}:missing").when(
            is_invalid, f"{field.name}:invalid"
        )

    return {field.name: build_error_column(field) for field in MEASUREMENTS}


def filter_valid_measurements(
    readings: DataFrame, columns: Sequence[str] = tuple(MEASUREMENTS.names)
) -> DataFrame:
    """Return typed readings with no validation errors in ``columns``, replacing NaN temperatures with null."""
    errors = measurement_error_columns()
    valid_readings = readings.filter(
        reduce(and_, [errors[name].isNull() for name in columns], F.lit(True))
    )
    return valid_readings.withColumn("end_t", F.when(~F.isnan("end_t"), F.col("end_t")))


def filter_invalid_measurements(readings: DataFrame) -> DataFrame:
    """Return the typed readings rejected by :func:`filter_valid_measurements`, with their ``reasons``."""
    return readings.withColumn(
        "reasons", F.concat_ws(",", *measurement_error_columns().values())
    ).filter(~is_valid_row())


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse each into typed fields and ``errors``, which is null for a valid request.

    ``errors`` is ``payload`` if the payload is not a single JSON object. Otherwise it lists missing or invalid fields.
    """
    deduplicated = repartition_across_cores(
        requests.select("request_id", *UNIT_KEY, "payload").distinct(), "request_id"
    )
    fields = F.struct(
        *[
            CELL_PARSERS[name](F.col("body")[name]).alias(name)
            for name in REQUEST_FIELDS
        ]
    )
    decoded = deduplicated.withColumn(
        "body", parse_json_object("payload", REQUEST_FIELDS)
    )
    typed = add_optimizer_barrier(
        decoded.withColumn("typed", F.when(F.col("body").isNotNull(), fields)), "typed"
    )
    invalid_fields = F.concat_ws(
        ",", *[F.when(F.col("typed")[name].isNull(), name) for name in REQUEST_FIELDS]
    )
    errors = F.when(F.col("typed").isNull(), "payload").when(
        invalid_fields != "", invalid_fields
    )
    return typed.select("request_id", *UNIT_KEY, "typed.*", errors.alias("errors"))


def get_request_cutoffs(requests: DataFrame) -> DataFrame:
    """Return each distinct request's as-of cutoff for readings, truncated to the second, or null if it is invalid."""
    cutoff = F.when(F.col("errors").isNull(), truncate_to_second("datetime"))
    return parse_requests(requests).select(
        "request_id", *UNIT_KEY, cutoff.alias("cutoff")
    )


def build_upload_report(uploads: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Report the valid and rejected line counts and per-column error counts for each upload."""
    parsed_cols = validated_lines.schema["typed"].dataType.names
    valid_time = F.when(is_valid_row(), F.col("typed.datetime"))
    counts = {
        "data_lines": F.count("*"),
        "valid_lines": F.count_if(is_valid_row()),
        "rejected_lines": F.count_if(~is_valid_row()),
        **{
            f"bad_{name}": F.count_if(F.col("reasons").contains(f"{name}:"))
            for name in parsed_cols
        },
        "n_heats": F.count_distinct(F.when(is_valid_row(), F.col("typed.heatid"))),
    }
    upload_stats = validated_lines.groupBy("upload_id").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min(valid_time).alias("first_time"),
        F.max(valid_time).alias("last_time"),
    )
    return (
        uploads.select("upload_id", *UNIT_KEY, "file_name")
        .join(upload_stats, "upload_id", "left")
        .fillna(0, list(counts))
        .withColumn(
            "outcome",
            F.when(F.col("valid_lines") > 0, "inserted").otherwise("no_valid_rows"),
        )
    )
