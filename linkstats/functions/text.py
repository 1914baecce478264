"""Text helpers: HTML escaping, UTF-16 lengths, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def html_escape(text: Column) -> Column:
    """Escape ``&`` first, then ``<``, ``>``, ``"`` and ``'`` (as ``&#039;``)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as browsers and JavaScript count it."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text (Unicode white space)."""
    return F.coalesce(text.rlike(r"^[\s\p{Z}\x{feff}]*\z"), F.lit(True))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"^[\s\p{Z}\x{feff}]+|[\s\p{Z}\x{feff}]+\z", "")


def missing_to_null(text: Column) -> Column:
    """Treat empty strings like nulls."""
    return F.nullif(text, F.lit(""))
