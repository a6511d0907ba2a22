"""How the store reads hand-typed form fields, as JVM-side column expressions.

The rules are lossy on purpose, because stored data was produced by them:
an integer keeps only digits and signs before reading the leading signed
number ('12.5' reads 125, '1e3' reads 13, '--5' reads 0), money also keeps
dots ('P1,234.50' reads 1234.50), and a date must be a real ``yyyy-MM-dd``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that the store trims from both ends of a field: space, tab,
# line feed, carriage return, NUL, vertical tab (and form feed).
_EDGE_SPACE = r"^[\s\x00]+|[\s\x00]+$"
_TAG = r"<[^>]*>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Remove ``<...>`` tags and trim white space at both ends. NULL stays NULL."""
    return F.regexp_replace(F.regexp_replace(_col(c), _TAG, ""), _EDGE_SPACE, "")


def read_int(c) -> Column:
    """Keep digits, '+' and '-', then read the leading signed integer; otherwise 0. NULL reads 0."""
    kept = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9+\-]", "")
    lead = F.regexp_extract(kept, r"^[+-]?[0-9]+", 0)
    return F.coalesce(lead.try_cast("bigint"), F.lit(0).cast("bigint"))


def read_money(c, precision: int = 12) -> Column:
    """Keep digits, '+', '-' and '.', read the leading signed decimal, round half up to cents; otherwise 0.

    Half-up rounding to cents depends only on the third decimal digit, so
    the parsed text is cut there before the exact decimal cast.
    """
    kept = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9+\-.]", "")
    lead = F.regexp_extract(kept, r"^[+-]?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})", 0)
    exact = F.regexp_replace(lead, r"\.$", "").try_cast("decimal(38,3)")
    return F.coalesce(F.round(exact, 2).try_cast(f"decimal({precision},2)"), F.lit(0).cast(f"decimal({precision},2)"))


def read_date(c) -> Column:
    """The cleaned text as a date when it is a real date written exactly ``yyyy-MM-dd``, else NULL."""
    s = clean_text(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


@cache
def _accents() -> tuple[str, str]:
    """Lower-case letters that Unicode composes of a letter and combining marks, then all marks; and the letters' bases.

    The final sigma counts as a sigma, since only its place in a word makes it one.
    """
    letters, marks = {"\u03c2": "\u03c3"}, []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.combining(ch):
            marks.append(ch)
        elif unicodedata.decomposition(ch):
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) > 1 and all(map(unicodedata.combining, parts[1:])):
                letters[ch] = parts[0]
    return "".join([*letters, *marks]), "".join(letters.values())


def fold_text(c) -> Column:
    """Lower-case text with combining marks stripped, so 'PIÑA' and 'pina' compare equal, as do 'МОЙ' and 'мои'."""
    return F.translate(F.lower(_col(c)), *_accents())


def fold_literal(s: str) -> str:
    """``fold_text`` for a Python string (the search term)."""
    letters, bases = _accents()
    return s.lower().translate({ord(a): bases[i : i + 1] for i, a in enumerate(letters)})


def contains_folded(c, term: str) -> Column:
    """True when the column contains ``term``, ignoring case and accents; '%' and '_' are plain characters."""
    return F.coalesce(F.instr(fold_text(c), fold_literal(term)) > 0, F.lit(False))
