"""Parse CSV lines and JSON objects into string fields, without type conversion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.functions import ColumnLike, as_column

_CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_JSON_NUMBER = (
    r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def strip_bom(text: ColumnLike) -> Column:
    """Remove the leading byte order mark (BOM) that some exporters add."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def split_csv_line(line: ColumnLike) -> Column:
    """Split a line on commas outside double quotes, preserving each cell's quotes."""
    line = as_column(line)
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def csv_value(cell: Column) -> Column:
    """Unquote a cell from :func:`split_csv_line`, returning null if it is empty."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 2)
    return F.when(is_quoted, unquoted).when(~cell.isin("", '""'), cell)


def csv_column_indices(header: ColumnLike, column_names: Sequence[str]) -> Column:
    """Return the 0-based index of each column's first occurrence in a header line, or -1 if it is absent."""
    header_names = F.transform(split_csv_line(strip_bom(header)), csv_value)
    return F.array(
        *[
            (F.array_position(header_names, name) - 1).cast("int")
            for name in column_names
        ]
    )


def parse_json_object(text: ColumnLike, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings; null unless ``text`` is exactly one JSON object.

    Works around two ``from_json`` behaviors. It reformats numbers (``12345678.0`` becomes ``1.2345678E7``),
    so they are quoted first. It also ignores trailing content, so the text is parsed as the first element
    of an array whose second element must be a sentinel that the text cannot contain: its own hash.
    """
    text = as_column(text)
    quoted = F.regexp_replace(text, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$1$2"')
    wrapped = F.concat(
        F.lit('{"items":['), quoted, F.lit(',{"_seal":"'), F.md5(text), F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*field_names, "_seal"))
    parsed = F.from_json(
        wrapped, f"items array<struct<{fields_ddl}>>, broken string", _STRICT_JSON
    )

    def extract_valid_object(document: Column) -> Column:
        is_valid = document["broken"].isNull() & (
            F.get(document["items"], 1)["_seal"] == F.md5(text)
        )
        return F.when(is_valid, F.get(document["items"], 0).dropFields("_seal"))

    # Transform a single-element array so the JSON is parsed once, however often the result is referenced.
    return F.transform(F.array(parsed), extract_valid_object)[0]
