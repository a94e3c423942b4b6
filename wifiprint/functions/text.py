"""Text predicates on identifiers and network names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six two-hex-digit pairs joined by ':' or '-', any case, separators may mix.
MAC_PATTERN = r"^[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}\z"


def valid_mac(c: Column) -> Column:
    return c.rlike(MAC_PATTERN)


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when the lower-cased text contains any keyword as a literal substring.

    Keywords are matched with ``contains`` (no regex), so '.' is a dot.  The
    predicate is a balanced OR tree of built-in expressions and stays in
    generated code.
    """
    low = F.lower(text)
    terms = [low.contains(F.lit(k)) for k in keywords]
    while len(terms) > 1:
        terms = [
            reduce(lambda a, b: a | b, terms[i : i + 2]) for i in range(0, len(terms), 2)
        ]
    return terms[0]
