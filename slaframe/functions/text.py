"""Text column functions: white-space trimming, cleaning and accent-free match keys.

All of them are built from Spark's own string expressions; none calls back into Python.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from slaframe.config import NULL_TOKENS, SENTINEL

# Characters Python's str.isspace() treats as white space, as a Java regex class.
WS_CLASS = r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same characters as a plain string, for btrim.
WS_CHARS = "".join(
    chr(c)
    for c in (*range(0x09, 0x0E), 0x20, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Characters a match key keeps, and the other ASCII ones, which separate its words as a space does.
_KEY_CHARS = string.ascii_lowercase + string.digits
_SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in _KEY_CHARS + " ")


# Anything but visible ASCII, letters of the European scripts and plain spaces; white space other than ' ' is in it.
_UNUSUAL = r"[^ -~\u00A1-\u167F]"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trim_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner text is kept as is.

    Most texts begin and end with visible ASCII, which is far cheaper to see than to search for white space.
    """
    visible = lambda place: F.substring(c, place, 1).between("!", "~")
    return F.when(visible(1) & visible(-1), c).otherwise(F.btrim(c, F.lit(WS_CHARS)))


def collapse_ws(c: Column) -> Column:
    """Trim Unicode white space and turn every inner run of it into one space."""
    runs = lambda text: text.contains("  ") | text.rlike(_UNUSUAL)
    collapsed = lambda text: F.btrim(F.regexp_replace(text, rf"{WS_CLASS}+", " "), F.lit(WS_CHARS))
    return _named(c, lambda text: F.when(runs(text), collapsed(text)).otherwise(F.trim(text)))


def null_tokens(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Turn the cell texts that stand for "missing" (empty, 'NA') into null."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def or_sentinel(c: Column, sentinel: str = SENTINEL) -> Column:
    """Null or empty text becomes the sentinel label."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(sentinel))


def clean_label(c: Column, sentinel: str = SENTINEL) -> Column:
    """Trimmed dimension label; null, empty or blank gives the sentinel."""
    return or_sentinel(trim_ws(c), sentinel)


def clean_name(c: Column, sentinel: str = SENTINEL) -> Column:
    """Trimmed label with inner white space collapsed (customer and requester names)."""
    return or_sentinel(collapse_ws(c), sentinel)


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, str]:
    """What the match key makes of every character beyond ASCII.

    The first two strings are arguments for ``translate``: characters that fold to one letter or digit, then
    combining marks, which have no counterpart and are dropped.  Ligatures, fractions and the like fold to
    several characters: the third string lists them, the fourth maps them ("x:text,...").
    """
    single, marks, several = {}, [], {}
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.combining(ch):
            marks.append(ch)
        elif unicodedata.decomposition(ch):
            parts = [x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x)]
            folded = "".join(x if x in _KEY_CHARS else " " for x in parts)
            if folded.strip():
                (single if len(folded) == 1 else several)[ch] = folded
    pairs = ",".join(f"{ch}:{folded}" for ch, folded in several.items())
    return "".join([*single, *marks]), "".join(single.values()), "".join(several), pairs


def match_key(c: Column) -> Column:
    """Case- and accent-free key for comparing names.

    Null gives ''; text is lower-cased, accents are folded away, every run of
    characters outside a-z and 0-9 becomes one space, and the ends are trimmed.
    """
    source, target, several, pairs = _fold_tables()
    ascii_only = lambda text: F.octet_length(text) == F.length(text)

    def spelt(text: Column) -> Column:
        chars = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
        return F.array_join(F.transform(chars, lambda x: F.coalesce(F.element_at(F.str_to_map(F.lit(pairs)), x), x)), "")

    # Each step looks first whether the text needs it: plain names cost little.
    # Dropping ligatures tells whether there are any, far faster than a pattern with hundreds of them.
    single = lambda text: F.when(ascii_only(text), text).otherwise(F.translate(text, source, target))
    ligatures = lambda text: F.when(~ascii_only(text) & (F.translate(text, several, "") != text), spelt(text)).otherwise(text)
    # A pattern takes ten times as long to find the gaps as exchanging single characters, so only other scripts need one.
    spaced = lambda text: F.when(ascii_only(text), F.translate(text, _SEPARATORS, " " * len(_SEPARATORS))).otherwise(F.regexp_replace(text, "[^a-z0-9]+", " "))
    words = lambda text: F.array_remove(F.split(text, " "), "")
    joined = lambda text: F.when(text.contains("  "), F.array_join(words(text), " ")).otherwise(F.trim(text))
    text = F.array(F.lower(F.coalesce(c, F.lit(""))))
    for step in (single, ligatures, spaced, joined):
        text = F.transform(text, step)
    return F.get(text, F.lit(0))


def match_key_py(text: str | None) -> str:
    """The same key computed in Python, for configuration values read on the driver."""
    if text is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", text.lower())
    stripped = "".join(x for x in decomposed if not unicodedata.combining(x))
    out, gap = [], False
    for ch in stripped:
        if ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            if gap and out:
                out.append(" ")
            out.append(ch)
            gap = False
        else:
            gap = True
    return "".join(out)
