"""Lenient and strict parsing of timestamp text into zone-free timestamps.

Text is valid when it reads ``YYYY-MM-DD HH:MM:SS``, the same with ``T`` for
the space, or a bare ``YYYY-MM-DD`` (midnight), and names a real calendar
time. Everything else (empty text, ``not available``, ``0000-00-00``,
``2018-02-30``, ``DD/MM/YYYY`` or slash dates) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: date, optionally followed by a space or 'T' and a time.
VALID_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_timestamp_text(c: Column | str) -> Column:
    """True when the text has an accepted layout and names a real time."""
    c = _col(c)
    return c.rlike(VALID_TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"\s+", "") == F.lit(""))


def parse_timestamp(c: Column | str, strict: bool = False) -> Column:
    """Parse timestamp text to ``timestamp_ntz``.

    Lenient (default): invalid text becomes NULL. Strict: invalid, non-blank
    text raises an error when evaluated; blank text is still NULL.
    """
    c = _col(c)
    parsed = F.when(c.rlike(VALID_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(is_blank(c), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("invalid timestamp text: "), c)).cast("timestamp_ntz"))
    )
