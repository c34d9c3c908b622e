"""Typed values from collected text: counters, instants and durations.

Everything is a built-in expression, so cleaning stays inside whole-stage
code generation; invalid text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# ISO 8601 instant with date, time, optional fraction and 'Z' or a +hh:mm
# offset. Anything else is not a valid collected time.
INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# ISO 8601 duration limited to hours, minutes and seconds, each optional
# and in that order: PT#H#M#S. Day parts and fractions do not match.
DURATION_PATTERN = r"\APT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"

# Integer digits, fraction digits without trailing zeros, exponent.
_NUMBER_PATTERN = r"^\s*[+-]?(\d*)\.?(\d*?)0*(?:[eE]([+-]?\d+))?\s*$"

_COUNTER_DECIMAL = DecimalType(38, 18)


def parse_counter(col: Column | str) -> Column:
    """Counter text as a bigint.

    Plain, decimal and exponent forms of an integer ('12', '12.0', '1e3')
    give that integer; fractional or non-numeric text gives null.
    """
    text = _c(col)
    value = text.try_cast(_COUNTER_DECIMAL)
    # The decimal is rounded to 18 places, so the text itself must show that nothing was lost.
    digits, fraction = (F.regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2))
    exponent = F.coalesce(F.regexp_extract(text, _NUMBER_PATTERN, 3).try_cast("int"), F.lit(0))
    zeros = F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))
    whole = F.when(fraction != "", F.length(fraction) <= exponent).otherwise(
        (zeros >= -exponent) | (zeros == F.length(digits)))
    # Plain digits take the cheap integer cast; other forms go through a decimal.
    return F.coalesce(text.try_cast("bigint"),
                      F.when(whole & (value == F.floor(value)), value.try_cast("bigint")))


def parse_instant(col: Column | str) -> Column:
    """ISO 8601 text with 'Z' or an offset as a UTC timestamp, else null.

    Impossible dates such as Feb 30 are null too.
    """
    text = _c(col)
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def duration_seconds(col: Column | str) -> Column:
    """Whole seconds of a PT#H#M#S duration; null for any other form.

    Bare 'PT' is 0; 'P0D', day parts, fractions, lower case, spaces and
    empty text are null.
    """
    text = _c(col)

    def part(group: int) -> Column:
        piece = F.regexp_extract(text, DURATION_PATTERN, group)
        return F.when(piece == "", F.lit(0).cast("bigint")).otherwise(piece.try_cast("bigint"))

    total = F.try_add(F.try_add(F.try_multiply(part(1), F.lit(3600)),
                                F.try_multiply(part(2), F.lit(60))), part(3))
    return F.when(text.rlike(DURATION_PATTERN), total.cast("bigint"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
