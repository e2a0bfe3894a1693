"""Lenient parsing of exported text into typed columns.

Exports render the same value in several ways, so every parser accepts only
text of an exact shape and gives NULL for anything else. The functions build
ordinary Spark expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip_outer: tab, line feed, vertical tab, form feed,
# carriage return, space, the separators 0x1c-0x1f, next line, no-break space
# and the Unicode space separators (what Python's str.strip() removes).
WHITESPACE = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"

# Timestamp shapes: a Spark pattern and the regex its text must match in full.
# M, d, H, m and s take one or two digits; the year takes exactly four.
ISO_DATETIME = ("yyyy-M-d H:m:s", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$")
US_DATETIME = ("M/d/yyyy H:m", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$")
US_DATE = ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
ISO_DATE = ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")

# Parsing profiles of the loaders: (formats tried in order, strip outer whitespace first).
TIMESTAMP_PROFILES: dict[str, tuple[tuple[tuple[str, str], ...], bool]] = {
    "us": ((US_DATETIME, US_DATE), False),
    "iso_us": ((ISO_DATETIME, US_DATETIME, US_DATE), False),
    "iso_us_trim": ((ISO_DATETIME, US_DATETIME, US_DATE), True),
    "full": ((ISO_DATETIME, US_DATETIME, US_DATE, ISO_DATE), True),
}

INT_TEXT = r"[+-]?[0-9]+"
PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_FLOAT = r"[+-]?(nan|inf|infinity)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, Unicode spaces).

    Nearly every parsed or hashed value passes through here, and a regular
    expression would try each of its characters as the start of the padding.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_timestamp(c: Column | str, profile: str = "full") -> Column:
    """Parse text by the first matching format of ``profile``; NULL when none match.

    Dates must exist (``2/30/2017`` gives NULL). The result is zone-less.
    """
    formats, strip = TIMESTAMP_PROFILES[profile]
    text = strip_outer(c) if strip else _col(c)
    attempts = [
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))
        for pattern, shape in formats
    ]
    return F.coalesce(*attempts).cast("timestamp_ntz")


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits after stripping, as a 32-bit int; else NULL."""
    text = strip_outer(c)
    return F.when(text.rlike(f"^{INT_TEXT}$"), text.try_cast("int"))


def strict_int_error(c: Column | str) -> Column:
    """True where a strict integer load would reject non-empty text: without its padding it isn't a sign and digits."""
    raw = _col(c)
    return F.coalesce((raw != "") & ~strip_outer(raw).rlike(f"^{INT_TEXT}$"), F.lit(False))


def parse_double(c: Column | str) -> Column:
    """A plain decimal number (optional sign, point and exponent) as a double.

    ``nan`` and ``inf`` spellings give NaN and infinities; text such as
    ``12,90``, ``1d`` or ``0.5f`` gives NULL.
    """
    text = strip_outer(c)
    special = (
        F.when(F.lower(text).contains("nan"), F.lit(float("nan")))
        .when(text.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(f"^{PLAIN_NUMBER}$"), text.try_cast("double"))
        .when(text.rlike(f"(?i)^{SPECIAL_FLOAT}$"), special)
    )


def parse_money(c: Column | str) -> Column:
    """A plain number rounded half up to a decimal(10,2); NULL when unparsable."""
    return parse_double(c).try_cast("decimal(10,2)")
