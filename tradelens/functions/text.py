"""Goods-description normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.missing import MISSING_TOKENS, TOKENS_SQL, ident

# Every character Unicode-aware text tools treat as whitespace when stripping:
# ASCII controls tab to carriage return, the four information separators
# 0x1C-0x1F, space, NEL, no-break space, and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
# The same characters as a plain set, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

MISSING_TEXT_LABEL = "NAN"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing whitespace; inner runs stay."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def normalize_text(raw: Column | str, missing_label: str = MISSING_TEXT_LABEL) -> Column:
    """Upper-case (full Unicode mapping) and strip edge whitespace; missing gives 'NAN'.

    Accents and inner spacing are kept, so 'SANGRÍA' and 'SANGRIA' stay apart.
    """
    if isinstance(raw, str):
        missing = F.expr(f"{ident(raw)} IS NULL OR {ident(raw)} IN ({TOKENS_SQL})")
        c = F.col(raw)
    else:
        c = raw
        missing = c.isNull() | c.isin(*MISSING_TOKENS)
    return F.when(missing, F.lit(missing_label)).otherwise(strip_edges(F.upper(c)))


def collapse_spaces(c: Column) -> Column:
    """Every run of whitespace becomes one space, edges removed."""
    return strip_edges(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "))
