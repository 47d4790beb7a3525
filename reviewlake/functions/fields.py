"""Positional records: a line cut at every separator, with trailing empty fields dropped.

A record line carries no quoting or escaping, so a separator inside a value shifts every later
field. Splitting follows the left-to-right, non-overlapping rule of ``java.lang.String.split``,
which also drops trailing empty fields. Spark's ``split`` keeps those, so they are cut off with
array arithmetic on the split pieces: the list ends at the last non-empty piece.

The width guard asks for a non-empty field at index 23 or later. For such a complete line no field
before 23 is trailing, so a split capped at 24 pieces (fields 0 to 22, then the rest of the line)
gives the same fields 0 to 22 without cutting the long tail of the line, and the rest holds a field
exactly when it is not made only of separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions._columns import as_column

RECORD_SEPARATOR = "::"
# A record is complete when some field at index 23 or later is non-empty.
COMPLETE_FIELDS = 24


def _java_quote(text: str) -> str:
    if not text:
        raise ValueError("separator must not be empty")
    if "\\E" in text:
        raise ValueError(f"separator {text!r} cannot be quoted")
    return "\\Q" + text + "\\E"


def split_pieces(value: Column | str, sep: str = RECORD_SEPARATOR, limit: int = -1) -> Column:
    """Every piece between separators, trailing empty pieces kept (at most ``limit`` when positive)."""
    return F.split(as_column(value), _java_quote(sep), limit)


def drop_trailing_empty(pieces: Column | str) -> Column:
    """The pieces up to the last non-empty one; [] when all are empty, null for null.

    ``pieces`` is referenced three times, so pass a column that is already computed (see
    ``sources.records.with_fields``) rather than a split expression.
    """
    p = as_column(pieces)
    last_from_end = F.array_position(F.reverse(F.transform(p, lambda x: x != F.lit(""))), F.lit(True))
    kept = F.when(last_from_end == 0, F.lit(0)).otherwise(F.size(p) - last_from_end + 1)
    return F.slice(p, F.lit(1), kept.cast("int"))


def split_record(value: Column | str, sep: str = RECORD_SEPARATOR) -> Column:
    """Fields of a record line as ``array<string>``: split at every ``sep``, trailing empties dropped.

    An empty line, or one holding only empty fields, gives an empty array; a null line gives null.
    """
    return drop_trailing_empty(split_pieces(value, sep))


def head_fields(value: Column | str, sep: str = RECORD_SEPARATOR, width: int = COMPLETE_FIELDS) -> Column:
    """Fields 0 to ``width - 2`` and, last, the rest of the line (a split capped at ``width`` pieces)."""
    return split_pieces(value, sep, width)


def head_is_complete(head: Column | str, sep: str = RECORD_SEPARATOR, width: int = COMPLETE_FIELDS) -> Column:
    """The width guard on :func:`head_fields`: all ``width`` pieces exist and the rest is not only separators."""
    h = as_column(head)
    only_separators = F.regexp_like(F.get(h, width - 1), F.lit(f"^(?:{_java_quote(sep)})*\\z"))
    return (F.size(h) == width) & ~only_separators


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (from 0) of a split record; null past the end."""
    return F.get(as_column(fields), index)


def n_fields(fields: Column | str) -> Column:
    """Number of fields left after dropping trailing empty ones."""
    return F.size(as_column(fields)).cast("int")


def is_complete(fields: Column | str, min_fields: int = COMPLETE_FIELDS) -> Column:
    """The width guard on exact fields: true when at least ``min_fields`` fields remain."""
    return F.size(as_column(fields)) >= min_fields
