"""Text expressions used to label and split result columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(entity: Column | str, period: Column | str) -> Column:
    """'<entity> (<period>)', such as 'Kenya (2020)'; NULL if either part is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws`` or ``format_string``.
    """
    return F.concat(_col(entity), F.lit(" ("), _col(period).cast("string"), F.lit(")"))


def split_last(name: Column | str, sep: str = "_") -> tuple[Column, Column]:
    """Split a name at its last separator: 'avg_obesity_latest' -> ('avg_obesity', 'latest').

    ``split(name, sep, 2)`` would cut at the first separator instead. A name without the
    separator gives two empty strings.
    """
    s = _col(name)
    pattern = "^(.*)" + _escape(sep) + "([^" + _escape(sep) + "]*)$"
    return F.regexp_extract(s, pattern, 1), F.regexp_extract(s, pattern, 2)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
