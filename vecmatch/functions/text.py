"""Text cleaning and tokenising expressions.

All of these are plain ``regexp_replace`` / ``split`` / ``filter`` chains, so they run
inside whole-stage code generation (array lambdas are interpreted but stay JVM-side).
Java regular expressions differ from Python's in what ``\\s`` and ``\\d`` match, so the
whitespace class is spelled out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: Java's \s (space, \t, \n, \x0B, \f, \r), the information separators
# U+001C-U+001F, NEL (U+0085) and every Unicode space separator (\p{Z}).
WS = r"\s\x0B\x1C-\x1F\x85\p{Z}"

# Characters of a URL-like run, and the same set plus '&' for the tail of the run.
_URL_CHARS = r"a-zA-Z0-9./?:@_=#\-"

# Cleaning steps, applied in this order.
NEWLINE_PATTERN = r"\n"
MARKUP_PATTERN = r"<[^>]*>|&quot|&nbsp"
# A match can only start where a run does, so a long run without a match is read once.
URL_PATTERN = r"(?<![" + _URL_CHARS + r"])(?:https?://)?[" + _URL_CHARS + r"]+\.[a-zA-Z]{2,6}[" + _URL_CHARS + r"&]*"
# Everything except CJK ideographs, ASCII letters, decimal digits, whitespace and ^ + ( ) . ?
SYMBOL_PATTERN = r"[^\x{4E00}-\x{9FFF}a-zA-Z\p{Nd}" + WS + r"+().?^]"
WS_RUN_PATTERN = "[" + WS + "]{2,}"
WS_EDGE_PATTERN = "^[" + WS + "]+|[" + WS + "]+$"
WS_ANY_PATTERN = "[" + WS + "]+"

# Terms for bag-of-words counting: runs of Unicode letters, Unicode digits and underscore.
TERM_PATTERN = r"[\p{L}\p{N}_]+"
# Word runs for the regex tokenizer: ASCII letters, digits and underscore.
ASCII_WORD_PATTERN = r"[A-Za-z0-9_]+"


def _strip_markup(text: Column) -> Column:
    out = F.regexp_replace(text, NEWLINE_PATTERN, "")
    out = F.regexp_replace(out, MARKUP_PATTERN, "")
    out = F.regexp_replace(out, URL_PATTERN, "")
    return F.regexp_replace(out, SYMBOL_PATTERN, " ")


def clean_text(text: Column) -> Column:
    """Remove newlines, tags, URLs and most symbols, squeeze whitespace, lower-case."""
    out = _strip_markup(text)
    out = F.regexp_replace(out, WS_RUN_PATTERN, " ")
    out = F.regexp_replace(out, WS_EDGE_PATTERN, "")
    return F.lower(out)


def clean_text_nospace(text: Column) -> Column:
    """As :func:`clean_text`, but delete every whitespace character."""
    out = _strip_markup(text)
    out = F.regexp_replace(out, WS_ANY_PATTERN, "")
    return F.lower(out)


def split_on_space(text: Column) -> Column:
    """Split on every single space; ``""`` gives ``[""]`` and a tab does not split."""
    return F.split(text, " ", -1)


def drop_listed(tokens: Column, words: list[str], case_sensitive: bool = True) -> Column:
    """Remove tokens that are members of ``words``, keeping order and repeats.

    ``words`` must be a small, size-checked list: it is inlined into the plan as a hash set.
    """
    if not words:
        return tokens
    if case_sensitive:
        return F.filter(tokens, lambda t: ~t.isin(words))
    lowered = sorted({w.lower() for w in words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))


def regex_terms(text: Column, pattern: str = TERM_PATTERN) -> Column:
    """Every maximal match of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def ascii_word_tokens(text: Column) -> Column:
    """Lower-case the text and return its maximal runs of ``[A-Za-z0-9_]``."""
    return F.regexp_extract_all(F.lower(text), F.lit(ASCII_WORD_PATTERN), F.lit(0))
