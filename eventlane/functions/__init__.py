"""Column expressions shared by the jobs."""

from eventlane.functions.text import (java_split, space_tokens, whitespace_tokens,
                                      SPACE, WHITESPACE)
from eventlane.functions.timefmt import format_instant

__all__ = ["java_split", "space_tokens", "whitespace_tokens", "SPACE", "WHITESPACE",
           "format_instant"]
