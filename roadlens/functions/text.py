"""Word tokens of a text column.

A token is a maximal run of ASCII letters, ASCII digits and underscore in the
lower-cased text, so ``Café`` gives ``caf`` and ``3.14`` gives ``3`` and ``14``.
Lower-casing is Unicode-aware; the split uses Java's ``\\W``, which is ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between tokens: a run of characters other than [A-Za-z0-9_].
WORD_SEPARATOR = r"\W+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null, blank text []."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(col), WORD_SEPARATOR), "")
