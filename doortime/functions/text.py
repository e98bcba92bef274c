"""Cleaning and normalization of string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doortime.measures import UNKNOWN

ZIP_LENGTH = 5

# Space and all control characters below it. Other whitespace, such as U+00A0, is preserved.
_PADDING = "".join(f"\\u{code:04x}" for code in range(ord(" ") + 1))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def trimmed(name: str) -> Column:
    """Trim spaces, tabs, line breaks and other control characters. Blank values become null."""
    # Few values are padded, and checking the first and last bytes is 10x cheaper than trimming.
    return F.expr(
        f"""CASE WHEN `{name}` >= '!' AND substr(binary(`{name}`), -1) >= binary('!') THEN `{name}`
            ELSE nullif(btrim(`{name}`, '{_PADDING}'), '') END"""
    )


def trimmed_columns(*names: str) -> list[Column]:
    """Trim the given columns, preserving their names."""
    return [trimmed(name).alias(name) for name in names]


def state_code(state: Column) -> Column:
    """Uppercase a trimmed state code. It is not validated against a list of states."""
    return F.upper(state)


def five_digit_zip(zip_code: Column) -> Column:
    """Restore leading zeros that spreadsheets drop from a trimmed ZIP, and strip any +4 suffix."""
    return F.lpad(zip_code, ZIP_LENGTH, "0")


def or_unknown(text: Column) -> Column:
    """Replace nulls with the placeholder used in reports."""
    return F.coalesce(text, F.lit(UNKNOWN))
