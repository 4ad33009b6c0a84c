"""Tokenisation shared by the batch and streaming word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Everything
# else -- punctuation, no-break space, the ideographic space U+3000, vertical tab --
# belongs to a token. Java's \s is not used because it also matches vertical tab.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"


def tokens(line: Column | str) -> Column:
    """Array of the non-empty tokens of ``line``, case and punctuation kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, TOKEN_SEPARATORS), lambda t: t != F.lit(""))
