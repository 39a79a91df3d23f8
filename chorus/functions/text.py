"""Text expressions: NUL removal, case-insensitive author keys, and LIKE-term
matching against lower-cased bodies."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\x00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_nul(c: str | Column) -> Column:
    """The value with every NUL character removed; null stays null."""
    return F.replace(_col(c), F.lit(NUL), F.lit(""))


def has_nul(c: str | Column) -> Column:
    return F.coalesce(F.instr(_col(c), NUL) > 0, F.lit(False))


def author_key(c: str | Column = "author") -> Column:
    """The case-folded user name used to compare authors."""
    return F.lower(_col(c))


def like_pattern(term: str) -> str:
    """A term as a Spark LIKE pattern.

    Terms are used as given: `%` is any run and `_` one character.  A backslash
    escapes only `%`, `_` and itself; before any other character it is dropped,
    which is how a backslash escape before an ordinary character behaves in SQL
    LIKE elsewhere, where Spark would raise instead.
    """
    # Read in pairs, so that an escaped backslash doesn't escape what follows it.
    return re.sub(r"\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") else m[1], term, flags=re.DOTALL)


def term_label(term: str) -> str:
    """The series label of a term: the term without `%` and apostrophes, trimmed."""
    return term.replace("%", "").replace("'", "").strip()


def term_labels(terms: Sequence[str]) -> list[str]:
    labels = [term_label(t) for t in terms]
    seen: dict[str, str] = {}
    for term, label in zip(terms, labels):
        if label in seen:
            raise ValueError(f"terms {seen[label]!r} and {term!r} share the label {label!r}")
        seen[label] = term
    return labels


def matches(body: str | Column, term: str) -> Column:
    """True when the lower-cased body is LIKE the term; the term is not lower-cased.
    A null body never matches."""
    return F.coalesce(F.lower(_col(body)).like(like_pattern(term)), F.lit(False))


def matches_any(body: str | Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [matches(body, t) for t in terms])


def matched_labels(body: str | Column, terms: Sequence[str]) -> Column:
    """Array of the labels of every term the body matches, in term order."""
    labels = term_labels(terms)
    tagged = F.array(*[F.when(matches(body, t), F.lit(lab)) for t, lab in zip(terms, labels)])
    return F.filter(tagged, lambda x: x.isNotNull())
