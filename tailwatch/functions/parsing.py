"""Parsing expressions for sensor files and manually entered requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailwatch.functions.numbers import is_finite

_AIRCRAFT_ID_PATTERN = r"\A([^-]+-[^-]+)\.csv\z"
# Spark's casts accept more than the formats allow ("2024-03", "1.5f", hexadecimal numbers), so
# strings are validated against these patterns before casting.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+"
# Matches a non-header line with a date in its first field and a decimal in its third.
_READING_PATTERN = rf"\n({_DATE_PATTERN})(?: [^;\n]*+)?+;[^;\n]*+;({_DECIMAL_PATTERN})(?=;|\r?\n|\r?\z)"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def parse_aircraft_id(path: Column | str) -> Column:
    """`QF-IHBY` for `any/folder/f35-20240214-QF-IHBY.csv`; null if the name has another shape."""
    last_two_tokens = F.substring_index(base_name(path), "-", -2)
    return F.nullif(
        F.regexp_extract(last_two_tokens, _AIRCRAFT_ID_PATTERN, 1), F.lit("")
    )


def parse_filename_date(path: Column | str) -> Column:
    """2024-02-14 for `f35-20240214-QF-IHBY.csv`, else null. Only good for filing names under."""
    digits = F.regexp_extract(base_name(path), r"-(\d{8})-", 1)
    return F.regexp_replace(digits, r"(\d{4})(\d\d)", "$1-$2-").try_cast("date")


def split_lines(content: Column | str) -> Column:
    """Split text into lines on LF or CRLF. Null is treated as an empty string."""
    terminated = F.concat(F.coalesce(content, F.lit("")), F.lit("\n"))
    return F.split(F.replace(terminated, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_day(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding. Invalid dates yield null."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation. Invalid input yields null; overflow yields infinity."""
    return F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def split_fields(line: Column | str) -> Column:
    """Split a sensor line into time, channel, value and remainder. Quotes are treated literally."""
    return F.split(line, ";", 4)


def parse_date_field(fields: Column) -> Column:
    """Parse the date of a sensor line. The time of day is ignored, even if invalid."""
    return parse_day(F.substring_index(F.get(fields, 0), " ", 1))


def parse_value_field(fields: Column) -> Column:
    """Parse the measurement value of a sensor line."""
    return parse_decimal(F.get(fields, 2))


def extract_reading_values(content: Column | str) -> Column:
    """Extract the values of a file's valid readings as an array, in line order.

    Spark interprets higher-order array functions instead of generating code for them, so matching
    a regex against the whole file is several times faster than parsing each line inside an array.
    """
    days, values = (
        F.regexp_extract_all(content, F.lit(_READING_PATTERN), group)
        for group in (1, 2)
    )
    readings = F.arrays_zip(
        days.try_cast("array<date>").alias("day"),
        values.try_cast("array<double>").alias("value"),
    )
    return F.filter(
        readings,
        lambda reading: reading["day"].isNotNull() & is_finite(reading["value"]),
    )["value"]


def content_digest(content: Column | str) -> Column:
    """Hash file content with SHA-256 for comparisons. Null gets a distinct, empty digest."""
    return F.coalesce(F.sha2(content, 256), F.lit(""))
