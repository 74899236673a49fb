"""Column expressions for splitting and normalising text.

Every function maps a Column to a Column using Spark's built-in expressions
only, so tokenizing stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters; everything else separates.
ALPHA = "[a-zA-Z]+"

# A word run: letters or digits followed by letters, digits or combining
# marks, or a run of underscores, repeated; plus the spaces, tabs, vertical
# tabs and form feeds touching it.  Group 1 is the run without that space.
# All repetitions are possessive: others need stack space for long runs.
WORD_RUN = r"[ \t\x0B\f]*+((?:[\p{L}\p{Nd}][\p{L}\p{Nd}\p{Mn}]*+|_++)++)[ \t\x0B\f]*+"

# Line terminators cut a line into pieces; no token spans them.
LINE_BREAK = r"[\r\n]"

# White space for stripping: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alpha_tokens(line: Column | str) -> Column:
    """Array of the maximal ASCII-letter runs of ``line``, case kept.

    A NULL line gives NULL, which explodes to no rows.
    """
    return F.regexp_extract_all(_col(line), F.lit(ALPHA), 0)


def boundary_tokens(line: Column | str) -> Column:
    """Array of word runs and the non-empty stretches between them.

    Each word run loses the spaces and tabs touching it; the text between two
    runs is kept verbatim, so ``'a , . b'`` gives ``a``, ``', .'``, ``b`` and a
    line of blanks is one token.  CR and LF cut the line and belong to no
    token.  Every run is wrapped in line feeds, the result split at CR and LF,
    and empty pieces dropped.
    """
    marked = F.regexp_replace(_col(line), WORD_RUN, "\n$1\n")
    return F.array_remove(F.split(marked, LINE_BREAK), "")


def fold_line(line: Column | str, case_sensitive: bool = False) -> Column:
    """Lowercase a whole line before tokenizing, unless ``case_sensitive``.

    Lowercasing is Unicode and locale-independent: KELVIN SIGN becomes ``k``
    and a dotted capital I becomes ``i`` followed by U+0307.
    """
    return _col(line) if case_sensitive else F.lower(_col(line))


def fold_token(word: Column | str) -> Column:
    """Lowercase a token after it has been found."""
    return F.lower(_col(word))


def strip_white_space(line: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``)."""
    return F.btrim(_col(line), F.lit(WHITE_SPACE))


def is_blank(line: Column | str) -> Column:
    """True for an empty or white-space-only line, NULL for a NULL line."""
    return strip_white_space(line) == F.lit("")


_JSON_SHORT_ESCAPES = {
    "0022": '\\"', "005c": "\\\\", "0008": "\\b", "000c": "\\f",
    "000a": "\\n", "000d": "\\r", "0009": "\\t",
}


def json_quote(word: Column | str) -> Column:
    """Render a string as a pure-ASCII JSON string literal.

    Quote and backslash get a backslash; tab, LF, CR, backspace and form feed
    use their short escapes; other control characters and every non-ASCII
    character become ``\\u`` and four lower-case hex digits of their UTF-16
    code units (a pair above U+FFFF).  The word is cut into UTF-16 code units
    as hex, each unit is mapped, and the pieces are joined again.
    """
    units = F.regexp_extract_all(
        F.lower(F.hex(F.encode(_col(word), "UTF-16BE"))), F.lit("[0-9a-f]{4}"), 0)

    def escape(unit: Column) -> Column:
        expr = None
        for code, text in _JSON_SHORT_ESCAPES.items():
            expr = (F.when(unit == code, F.lit(text)) if expr is None
                    else expr.when(unit == code, F.lit(text)))
        printable = (unit >= F.lit("0020")) & (unit <= F.lit("007e"))
        return (expr.when(printable, F.decode(F.unhex(unit), "UTF-16BE"))
                .otherwise(F.concat(F.lit("\\u"), unit)))

    body = F.array_join(F.transform(units, escape), "")
    return F.when(_col(word).isNotNull(), F.concat(F.lit('"'), body, F.lit('"')))


def token_class(token: Column | str) -> Column:
    """Class of a boundary token: ``word`` if it holds a Unicode letter, else
    ``number`` if it holds a decimal digit, else ``space`` if it is all white
    space, else ``other``."""
    t = _col(token)
    return (F.when(t.rlike(r"\p{L}"), F.lit("word"))
            .when(t.rlike(r"\p{Nd}"), F.lit("number"))
            .when(strip_white_space(t) == F.lit(""), F.lit("space"))
            .otherwise(F.lit("other")))
