"""Parse and write CSV records whose column count and order vary by file, which ``from_csv`` and ``to_csv`` cannot do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted field values; return null if a quote is unterminated."""
    prefixed = F.concat(F.lit(","), record)
    fields = F.transform(
        F.regexp_extract_all(prefixed, F.lit(f",({_FIELD})")), _unquote
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        prefixed.rlike(rf"\A(?:,{_FIELD})*+\z"), fields
    )


def join_record(texts: Column | str) -> Column:
    """Join values into a CSV record, quoting only where needed; nulls become empty fields."""
    return F.array_join(F.transform(texts, _quote), ",", "")


def _unquote(field: Column) -> Column:
    quoted_prefix = rf'\A"({_QUOTED_TEXT})"'
    content = F.replace(
        F.regexp_extract(field, quoted_prefix, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(content, F.regexp_replace(field, quoted_prefix, "")),
    ).otherwise(field)


def _quote(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
