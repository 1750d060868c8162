"""Line splitting with the semantics of Java's ``String.split(regex)``.

``String.split`` keeps leading and inner empty tokens but drops trailing ones; an
empty string gives one empty token and a string made only of delimiters gives
none. Spark's ``split`` keeps trailing empties, so the trailing run of delimiters
is stripped first. Every delimiter pattern here matches exactly one character,
so runs of delimiters produce empty tokens between them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One U+0020 space.
SPACE = " "
# One Java whitespace character: space, tab, line feed, vertical tab, form feed,
# carriage return. Other Unicode spaces such as U+00A0 are not delimiters.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# One comma.
COMMA = ","


def java_split(col: Column | str, delimiter: str) -> Column:
    """Split ``col`` at every match of the one-character pattern ``delimiter``.

    Null input gives a null array.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, f"(?:{delimiter})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter, -1)))


def space_tokens(col: Column | str) -> Column:
    """Tokens of a line split at single spaces (tabs and other characters stay in tokens)."""
    return java_split(col, SPACE)


def whitespace_tokens(col: Column | str) -> Column:
    """Tokens of a line split at single whitespace characters."""
    return java_split(col, WHITESPACE)


def comma_fields(col: Column | str) -> Column:
    """Fields of a comma-separated value, trailing empty fields dropped."""
    return java_split(col, COMMA)
