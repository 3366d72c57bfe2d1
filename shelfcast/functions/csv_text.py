"""Strict CSV parsing. Spark's CSV reader silently repairs malformed quoting, which ingestion must reject."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_BYTE_ORDER_MARK = "\ufeff"


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF line endings, stripping any leading byte-order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(content: Column) -> Column:
    """Return the first element of `split_lines` without splitting the rest of the content."""
    line_end = F.instr(content, "\n")
    return split_lines(
        F.when(line_end > 0, F.left(content, line_end)).otherwise(content)
    )[0]


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if it has a stray or unclosed quote."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` element and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
