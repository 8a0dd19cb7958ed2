"""Parse raw string columns into typed values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.temporal import EPOCH, instant
from tillwatch.schemas import REJECT, SUCCESS

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Alternative status values that offices use for the two operation results.
SUCCESS_SYNONYMS = ("APPROVED", "ACCEPTED", "OK")
REJECT_SYNONYMS = ("DECLINED", "DENIED", "FAILED")

# Excel serial dates use the first epoch, unless the workbook declares the 1904 date system.
SERIAL_EPOCH = date(1899, 12, 30)
SERIAL_EPOCH_1904 = date(1904, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_id(text: Column) -> Column:
    """Trim an ID, preserving leading zeros. Blank IDs become null."""
    return F.nullif(strip(text), F.lit(""))


def normalize_result(text: Column) -> Column:
    """Upper-case a status and map its synonyms to SUCCESS or REJECT. Other statuses pass through."""
    status = F.upper(strip(text))
    return (
        F.when(status.isin(*SUCCESS_SYNONYMS), SUCCESS)
        .when(status.isin(*REJECT_SYNONYMS), REJECT)
        .otherwise(status)
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or T separator, up to six fractional digits and no time zone."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.\d{{1,6}})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, discarding an optional time component."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"), text.try_cast("date")
    )


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Read a time by the first that fits of Spark's datetime patterns, such as ``dd.MM.yyyy HH:mm``."""
    # Parse as UTC so that the session time zone and its DST transitions cannot shift a naive timestamp.
    candidates = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        for pattern in formats
    ]
    timestamp = F.coalesce(*candidates, F.lit(None).cast("timestamp"))
    return instant(EPOCH) + F.unix_micros(timestamp) * F.lit(timedelta(microseconds=1))


def parse_serial_date(text: Column, epoch: date = SERIAL_EPOCH) -> Column:
    """Parse an Excel serial date (days since ``epoch``), discarding the fractional time component."""
    serial = text.try_cast("double")
    parsed_date = F.date_add(
        F.lit(epoch.isoformat()).cast("date"), F.floor(serial).cast("int")
    )
    return F.when(
        (serial >= (date.min - epoch).days) & (serial < (date.max - epoch).days + 1),
        parsed_date,
    )


def normalize_number_text(text: Column) -> Column:
    """Trim the text and replace a decimal comma with a point. Return null if the result is not numeric."""
    normalized = F.replace(strip(text), F.lit(","), F.lit("."))
    return F.when(normalized.rlike(_NUMBER_PATTERN), normalized)


def parse_amount(number_text: Column) -> Column:
    """Cast ``normalize_number_text`` output to decimal(18,2), rounding half away from zero. Return null on overflow.

    The cast to double only guards against extreme exponents, which would stall decimal arithmetic.
    """
    magnitude = F.abs(number_text.try_cast("double"))
    return (
        F.when(magnitude < 0.001, "0")
        .when(magnitude < 1e17, number_text)
        .try_cast("decimal(18,2)")
    )
