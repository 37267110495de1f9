"""Text expressions: byte-width cuts, header names and zip labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_utf8(c: Column | str, width: int) -> Column:
    """Cut text to at most ``width`` UTF-8 bytes without splitting a character.

    A character that the cut would split is dropped whole, so ``'são'`` at 2
    bytes gives ``'s'``. The first ``width`` bytes are taken and repaired
    with ``make_valid_utf8``: whole characters decode as themselves and a
    split last character turns into at most three replacement characters.
    With ``k`` the repaired length, the answer is the longest of the first
    ``k``, ``k-1``, ``k-2`` or ``k-3`` characters that fits the width. Only
    built-in expressions are used, so the cut stays inside whole-stage code
    generation.
    """
    c = _col(c)
    repaired = F.make_valid_utf8(F.substring(F.encode(c, "UTF-8"), 1, width).cast("string"))
    k = F.char_length(repaired)
    out = F.when(F.octet_length(c) <= width, c)
    for drop in range(4):
        prefix = F.substring(c, F.lit(1), k - drop)
        out = out.when(F.octet_length(prefix) <= width, prefix)
    return out
def normalize_name(c: Column | str) -> Column:
    """Header normalization: lower case, trim edge white space, spaces to ``_``.

    Runs of spaces are kept, so ``' Order  ID '`` gives ``'order__id'``.
    """
    c = _col(c)
    trimmed = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, " ", "_")


def normalize_header(name: str) -> str:
    """The same normalization for a header name held on the driver."""
    return name.lower().strip().replace(" ", "_")


def zip_label(prefix: Column | str) -> Column:
    """Zip prefix as text with its leading zeros restored (1037 -> '01037').

    Values of five or more digits are kept whole.
    """
    s = _col(prefix).cast("string")
    return F.when(F.length(s) >= 5, s).otherwise(F.lpad(s, 5, "0"))
