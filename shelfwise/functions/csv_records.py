"""Strict parsing of semicolon-delimited CSV.

Spark's CSV reader repairs stray quotes and skips empty lines. The loaders must report both, so
they validate each record: a field must either contain no quotes or be fully quoted, with inner
quotes escaped by doubling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    trim,
    when,
)

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|[^";]*+)'
_ONE_LINE_FIELD = rf'(?:"{_QUOTED_BODY}"|[^";\n]*+)'


def has_field_count(record: Column, count: int) -> Column:
    """Check whether ``record`` consists of exactly ``count`` well-formed fields."""
    return record.rlike(r"\A" + ";".join([_FIELD] * count) + r"\z")


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(";")), lit(rf"\G({_FIELD});"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null; a quoted empty field becomes an empty string."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), trim(text).try_cast(data_type))


def is_record(text: Column) -> Column:
    """Check whether ``text`` is a single record of any number of fields, with line breaks only inside quotes."""
    return text.rlike(rf"\A{_ONE_LINE_FIELD}(?:;{_ONE_LINE_FIELD})*+\z")


def has_unpaired_quote(line: Column) -> Column:
    """Check whether ``line`` has an odd number of quotes, meaning it opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
