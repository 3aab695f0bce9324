"""Text expressions: words, lines, line-oriented regular expressions, globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab,
# form feed.  Written with explicit escapes so Java's \v (a wider class) is
# never involved.
WHITESPACE_CLASS = r"[ \t\n\r\x0B\f]"
WORD = r"[^ \t\n\r\x0B\f]+"


def words(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters, unchanged."""
    return F.filter(F.split(text, WHITESPACE_CLASS + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def line_feeds(text: Column) -> Column:
    """Number of line feed characters; 0 for null text."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0))


def lines(text: Column) -> Column:
    """Array of the lines of ``text`` split at line feeds; a final empty
    piece after a trailing line feed is not a line.  Carriage returns stay."""
    parts = F.split(text, "\n", -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def line_regex(pattern: str, ignore_case: bool = False) -> str:
    """A Java regular expression with Perl line semantics for one line:
    only a line feed ends a line (``(?d)``), so ``$`` does not match before
    a final carriage return and ``.`` matches it; with ``ignore_case``,
    Unicode simple case folding (``(?iu)``)."""
    flags = "d" + ("iu" if ignore_case else "")
    return f"(?{flags}){pattern}"


def glob_regex(glob: str, slash_special: bool = False) -> str:
    """Translate a shell wildcard to an anchored regular expression.

    ``*`` matches any run of characters and ``?`` one character (neither
    crosses a ``/`` when ``slash_special``); ``[...]`` is a class, ``[!...]``
    a negated one; everything else is literal.
    """
    any_char = "[^/]" if slash_special else "(?s:.)"
    out, i, n = [], 0, len(glob)
    while i < n:
        ch = glob[i]
        if ch == "*":
            out.append(any_char + "*")
        elif ch == "?":
            out.append(any_char)
        elif ch == "[":
            j = i + 1
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            k = glob.find("]", j)
            if k == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : k]
                negate = body.startswith("!")
                if negate:
                    body = body[1:]
                # characters that are special inside a class in Java or Python
                body = "".join("\\" + c if c in "\\[]&^~|" else c for c in body)
                out.append("[" + ("^" if negate else "") + body + "]")
                i = k
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + r"\z"


def file_name(path: Column) -> Column:
    """The part of a path after the last slash."""
    return F.substring_index(path, "/", -1)
