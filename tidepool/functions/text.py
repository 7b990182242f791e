"""Text helpers with JVM string semantics.

``String.split`` on the JVM keeps a leading empty token but drops every trailing
empty token, and ``String.trim`` removes every character up to U+0020.  Spark's
``split`` keeps both ends and ``trim`` only removes spaces, so these helpers
rebuild the JVM behaviour from built-in expressions (no Python in the hot path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM's String.trim removes: U+0000 to U+0020.
CONTROL_OR_SPACE = r"[\x00-\x20]"

# Separator runs used by the word splitters: anything but ASCII letters, digits, '_'.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
WORD_RUN = r"[A-Za-z0-9_]+"
# JVM \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Remove characters U+0000..U+0020 at both ends (JVM ``String.trim``)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _strip_trailing(c: Column, sep_run: str) -> Column:
    # Anchored at the start of the reversed string, so the regex is linear even
    # for long runs of separators (a trailing-anchored search is quadratic).
    return F.reverse(F.regexp_replace(F.reverse(c), "^(?:" + sep_run + ")", ""))


def jvm_split(c, sep: str, sep_run: str | None = None) -> Column:
    """Split like the JVM's ``String.split(sep)``.

    ``sep`` is the separator regex; ``sep_run`` matches one or more separators
    at the end of the string (defaults to ``(?:sep)+``).  A leading empty token
    is kept, trailing empty tokens are dropped, ``''`` gives ``['']`` and a
    string made only of separators gives ``[]``.
    """
    c = _col(c)
    run = sep_run or "(?:" + sep + ")+"
    stripped = _strip_trailing(c, run)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def jvm_tokens(c) -> Column:
    """Lower-case (full Unicode rules) and split at runs of non ``[A-Za-z0-9_]``.

    Empty tokens are kept the JVM way: ``''`` gives ``['']``, ``',a b'`` gives
    ``['', 'a', 'b']`` and ``',,,'`` gives ``[]``.
    """
    return jvm_split(F.lower(_col(c)), NON_WORD_RUN, NON_WORD_RUN)


def ascii_words(c) -> Column:
    """Non-empty words: maximal runs of ASCII letters, digits and '_' after lower-casing."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RUN), 0)
