"""String column functions with the exact semantics the jobs rely on.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation and works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgraph.functions._cols import to_col

# Characters with a special meaning in a Java regular expression; a
# one-character delimiter outside this set is matched literally (and takes the
# JVM's fast split path).
_REGEX_META = ".$|()[]{}^?*+\\"

# ASCII white space as Java's \s class defines it: space, tab, line feed,
# vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def _literal_pattern(delimiter: str) -> str:
    if len(delimiter) != 1:
        raise ValueError("delimiter must be exactly one character")
    return "\\" + delimiter if delimiter in _REGEX_META else delimiter


def split_keep_leading(col, delimiter: str) -> Column:
    """Split a string on one literal character, like ``String.split`` on the JVM.

    * ``""`` gives ``[""]``;
    * trailing delimiters are dropped, and if nothing is left the result is ``[]``;
    * leading and inner empty tokens are kept (``"a  b"`` gives ``a, "", b``).

    A NULL input gives NULL.
    """
    c = to_col(col)
    trimmed = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _literal_pattern(delimiter), -1))
    )


def split_whitespace_runs(col) -> Column:
    """Split at runs of ASCII white space, like ``String.split("\\\\s+")``.

    Trailing white space adds no field; leading white space gives an empty
    first field; a string of only white space gives ``[]``.
    """
    c = to_col(col)
    trimmed = F.rtrim(c, F.lit(ASCII_WHITESPACE))
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+", -1))
    )


def contains_literal(col, term: str) -> Column:
    """Literal, case-sensitive substring test; NULL values never match."""
    c = to_col(col)
    return F.coalesce(c.contains(F.lit(term)), F.lit(False))


def replace_all(col, old: str, new: str) -> Column:
    """Replace every non-overlapping occurrence of ``old``, scanning left to right."""
    return F.replace(to_col(col), F.lit(old), F.lit(new))


def lower_unicode(col) -> Column:
    """Unicode default full lower-casing with no locale tailoring.

    ``İ`` becomes ``i`` plus U+0307 and a word-final ``Σ`` becomes ``ς``.
    """
    return F.lower(to_col(col))


def text_or_null(col, null_as: str = "null") -> Column:
    """A string column where NULL renders as the text ``null``, as string
    concatenation does on the JVM."""
    return F.coalesce(to_col(col), F.lit(null_as))


def concat_text(*parts, null_as: str | None = "null") -> Column:
    """Concatenate columns and literals; NULL parts render as ``null_as``.

    With ``null_as=None`` any NULL part makes the result NULL.
    """
    cols = []
    for p in parts:
        c = p if isinstance(p, Column) else F.lit(p)
        cols.append(c if null_as is None else F.coalesce(c, F.lit(null_as)))
    return F.concat(*cols)
