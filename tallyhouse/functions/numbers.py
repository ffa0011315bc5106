"""Column expressions for numeric calculations, parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.text import trim_whitespace

# Chinese digits in their standard and financial forms, the colloquial two, and both forms of ten.
CHINESE_DIGITS = "零一二三四五六七八九壹贰叁肆伍陆柒捌玖两"
CHINESE_DIGIT_VALUES = "01234567891234567892"
CHINESE_TENS = "十拾"

_DIGITS = "[0-9](?:_?[0-9])*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_FLOAT = rf"(?i)\A[+-]?(?:inf|infinity|nan|{_DECIMAL})\z"

_MAX_DOUBLE_DIGITS = 17


def is_finite(column: str) -> Column:
    """Check whether a value is finite. Returns false for NaN and infinity, and null for null input."""
    return F.abs(column) < float("inf")


def percent_change(new: Column, old: Column) -> Column:
    """Return the signed change as a percentage of ``old``, or null if ``old`` is zero."""
    return F.try_divide((new - old) * 100.0, old)


def is_numeric(text: Column | str) -> Column:
    """Check whether a string is a floating-point number. Unlike a cast, this rejects ``3d`` and hex literals."""
    return F.coalesce(trim_whitespace(text).rlike(_FLOAT), F.lit(False))


def extract_unsigned_numbers(text: Column | str) -> Column:
    """Extract all unsigned numbers verbatim as an array of (``integer_part``, ``fraction_part``) structs."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0),
        lambda number: F.struct(
            F.substring_index(number, ".", 1).alias("integer_part"),
            F.ltrim(number, F.lit("0123456789")).alias("fraction_part"),
        ),
    )


def small_count(numeral: Column) -> Column:
    """Parse a string of ASCII digits or a Chinese numeral below 100. Returns null for any other input."""
    digit_pattern = f"[{CHINESE_DIGITS}]"
    ten_pattern = f"[{CHINESE_TENS}]"
    # Insert the implied digits (十 becomes 一十零) so that removing the ten leaves positional notation.
    expanded = F.regexp_replace(
        F.regexp_replace(numeral, rf"\A{ten_pattern}", "一十"),
        rf"{ten_pattern}\z",
        "十零",
    )
    ascii_digits = F.translate(
        expanded, CHINESE_DIGITS + CHINESE_TENS, CHINESE_DIGIT_VALUES
    )
    return (
        F.when(numeral.rlike(r"\A[0-9]+\z"), numeral)
        .when(
            numeral.rlike(
                rf"\A(?:{digit_pattern}|{digit_pattern}?{ten_pattern}{digit_pattern}?)\z"
            ),
            ascii_digits,
        )
        .cast("double")
    )


def format_shortest_decimal(column: str) -> Column:
    """Format a double as the shortest plain decimal that round-trips, with at least one fractional digit.

    Casting to string uses scientific notation outside 0.001 to 10,000,000 and does not always give the shortest form.
    Returns null for null, NaN and infinite values.
    """
    value = F.col(column)
    formats = F.split(
        F.lit(" ".join(f"%.{precision}e" for precision in range(_MAX_DOUBLE_DIGITS))),
        " ",
    )
    scientific = F.aggregate(
        formats,
        F.lit(""),
        lambda acc, fmt: F.when(acc.try_cast("double") == value, acc).otherwise(
            F.printf(fmt, value)
        ),
    )
    return F.when(is_finite(column), let(scientific, _expand_scientific_notation))


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, "e.*|[-.]", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent),
        digits,
        F.repeat(F.lit("0"), exponent),
        F.lit("0"),
    )
    integer_length = F.greatest(exponent + 1, F.lit(1))
    fraction = F.regexp_replace(F.substr(padded, integer_length + 1), r"(?<=.)0+\z", "")
    return F.concat(
        F.regexp_extract(scientific, "^-?", 0),
        F.left(padded, integer_length),
        F.lit("."),
        fraction,
    )
