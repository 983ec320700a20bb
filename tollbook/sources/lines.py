"""Parsing and validation of raw collector lines, each expected to be a JSON object with the log columns as fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tollbook.schema import LOG_COLUMNS

ACCEPTED = "ok"

# Accept only standard JSON: disable Spark's extensions and lift the parser's size limits.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_HOURS_MINUTES_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"T{_HOURS_MINUTES_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOURS_MINUTES_PATTERN})\z"
)


def parse_lines(
    lines: DataFrame, fields: Sequence[str] = tuple(LOG_COLUMNS)
) -> DataFrame:
    """Parse the `line` column, adding a `verdict` and the typed `fields`. Invalid input never fails the query.

    The verdict is the first that applies:

    - `malformed`: the line is not exactly one JSON object.
    - `bad_timestamp`: the timestamp is not valid RFC 3339 with at most microsecond precision.
    - `bad_number`: a numeric field, quoted or not, is invalid for its column type.
    - `ok`: all other lines, even those with implausible values. Fields are populated only for this verdict.

    `fields` must include `timestamp`. Unlisted fields are not validated.
    """
    parsed_df = lines.select(
        "*", _parse_json_fields(col("line"), fields).alias("_parsed")
    )
    raw_record = get("_parsed", 0)
    typed_df = parsed_df.select(
        "*",
        _is_single_json_object(col("_parsed"), col("line")).alias("_is_object"),
        *(
            _cast_field(raw_record[name], LOG_COLUMNS[name]).alias(f"_{name}")
            for name in fields
        ),
    )
    verdict = when(~col("_is_object"), "malformed").when(
        col("_timestamp").isNull(), "bad_timestamp"
    )
    for name in fields:
        if LOG_COLUMNS[name] in ("int", "bigint", "double"):
            verdict = verdict.when(
                raw_record[name].isNotNull() & col(f"_{name}").isNull(), "bad_number"
            )
    return typed_df.withColumn("verdict", verdict.otherwise(ACCEPTED)).select(
        *lines.columns,
        "verdict",
        *(when(is_accepted(), col(f"_{name}")).alias(name) for name in fields),
    )


def clear_accepted_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Null out `line` for accepted rows to reduce shuffle and storage size. Only quarantined rows need it."""
    return parsed_df.withColumn("line", when(~is_accepted(), col("line")))


def is_accepted() -> Column:
    """Return a predicate that matches lines that passed validation."""
    return col("verdict") == ACCEPTED


def _build_end_sentinel(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _parse_json_fields(line: Column, fields: Sequence[str]) -> Column:
    """Parse the line as the first element of a JSON array whose second element is an end sentinel.

    Spark's parser ignores trailing content after the first JSON value. It reaches the sentinel only if nothing
    follows the line's object. The sentinel is a hash of the line, so the input cannot spoof it.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*fields, "_end"))
    wrapped = concat(
        lit("["), line, lit(',{"_end":"'), _build_end_sentinel(line), lit('"}]')
    )
    return from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON)


def _is_single_json_object(parsed: Column, line: Column) -> Column:
    return get(parsed, 0).isNotNull() & get(parsed, 1)["_end"].eqNullSafe(
        _build_end_sentinel(line)
    )


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a raw string field to `data_type`, returning null if the value is invalid."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return when(text.rlike(_TIMESTAMP_PATTERN), _parse_timestamp(text))
    if data_type == "double":
        number = text.try_cast(data_type)
        return when(
            text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, applying its UTC offset manually because Spark's cast rejects offsets beyond 18 hours."""
    local_as_utc = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    minutes = substring(text, -5, 2).try_cast("bigint") * 60 + substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_minutes = when(substring(text, -6, 1) == "-", -minutes).otherwise(minutes)
    utc_timestamp = timestamp_micros(
        unix_micros(local_as_utc) - offset_minutes * 60_000_000
    )
    return when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(utc_timestamp)
