"""Text expressions: control-character trimming and space tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions._columns import as_column

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_control(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends (spaces, tabs, CR, LF, NUL...)."""
    return F.btrim(as_column(c), F.lit(CONTROL_AND_SPACE))


def has_tokens(c: Column | str) -> Column:
    """False for a text made only of U+0020 spaces (it has no tokens); true otherwise, even for ''."""
    col = as_column(c)
    return (col == "") | (F.rtrim(col) != "")


def tokens(c: Column | str) -> Column:
    """Tokens of a text as ``array<string>``.

    Only U+0020 separates. Trailing spaces are dropped first; leading or doubled spaces give empty
    tokens and an empty text gives one empty token. Tabs, no-break spaces, punctuation and case stay
    inside tokens. Filter with :func:`has_tokens` first: an all-space text has no tokens.
    """
    return F.split(F.rtrim(as_column(c)), " ", -1)
