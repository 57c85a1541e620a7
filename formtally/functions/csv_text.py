"""Column expressions for the two CSV dialects that Spark's CSV data source cannot handle.

Spark's reader silently repairs malformed quoting and requires one schema for all files. Its
writer cannot leave the null marker unquoted while quoting every other value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and stack-safe on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD}),"

# Null marker and escape sequences of the fully quoted dialect.
NULL_MARKER = r"\N"
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\\n", "\0": "\\0"}


def split_line(line: Column) -> Column:
    """Split an RFC 4180 line into fields, keeping quotes. Return null if the quoting is invalid."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    return when(line.rlike(_VALID_LINE), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a valid field and unescape doubled quotes."""
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


def backslash_escape(text: Column | str) -> Column:
    """Escape special characters with backslashes for the fully quoted dialect."""
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def quote_or_mark_null(value: Column | str) -> Column:
    """Double-quote an already escaped value, or return the unquoted null marker if it is null."""
    return coalesce(concat(lit('"'), value, lit('"')), lit(NULL_MARKER))
