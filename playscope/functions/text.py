"""Text cleaning and the two tokenizers.

Embedding tokens: lower case, accents removed, runs of letters, underscores
and non-decimal numerals of 2 to 15 characters not starting with '_'.
Analyzed terms: lower case with accents kept, runs of letters, digits,
combining marks and underscores that an inner apostrophe or period may join;
every Han ideograph and Hiragana character is a term of its own.

Both are JVM expressions (translate, regexp_replace, regexp_extract_all,
filter), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of an embedding token, as a Java regex class.
TOKEN_PATTERN = r"[\p{L}\p{Nl}\p{No}_]+"
TOKEN_MIN_LEN = 2
TOKEN_MAX_LEN = 15

# Characters of an analyzed term run (Han and Hiragana stand alone). A combining
# mark belongs to what stands before it, so none begins a run.
_START = r"[\p{L}\p{N}_&&[^\p{IsHan}\p{IsHiragana}]]"
_RUN = r"[\p{L}\p{N}\p{M}_&&[^\p{IsHan}\p{IsHiragana}]]"
TERM_PATTERN = (r"[\p{IsHan}\p{IsHiragana}]|" + _START + _RUN + r"*(?:['’.]" + _RUN + r"+)*")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control_chars(c, replacement: str = "") -> Column:
    """Delete line feeds, carriage returns and tabs (words either side join)."""
    if replacement == "":
        return F.translate(_col(c), "\n\r\t", "")
    return F.regexp_replace(_col(c), "[\n\r\t]", replacement)


def blank_separators(c) -> Column:
    """Replace every comma and tab with a space."""
    return F.regexp_replace(_col(c), "[,\t]", " ")


def blank_tabs(c) -> Column:
    """Replace every tab with a space."""
    return F.translate(_col(c), "\t", " ")


@functools.lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """(from, to) strings for translate: each precomposed character that
    canonical decomposition turns into a base plus combining marks maps to
    the base with the marks removed. Generated from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = unicodedata.normalize(
            "NFC", "".join(x for x in nfd if unicodedata.category(x) != "Mn"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c) -> Column:
    """Remove accents: map precomposed letters to their base and delete
    combining marks, so 'é' and 'e' + U+0301 both become 'e'."""
    src, dst = accent_fold_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{Mn}+", "")


def embedding_tokens(c) -> Column:
    """Tokens for word-vector lookup; null or blank text gives an empty array."""
    text = fold_accents(F.lower(_col(c)))
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.filter(
        runs,
        lambda t: (F.length(t) >= TOKEN_MIN_LEN) & (F.length(t) <= TOKEN_MAX_LEN)
        & ~t.startswith("_"))


def analyzed_terms(c) -> Column:
    """All analyzed terms of a text, in order, repeats kept; null gives []."""
    return F.regexp_extract_all(F.coalesce(F.lower(_col(c)), F.lit("")), F.lit(TERM_PATTERN), 0)


def distinct_terms(c) -> Column:
    """Distinct analyzed terms of a text."""
    return F.array_distinct(analyzed_terms(c))
