"""HTML character entity decoding, for which Spark has no built-in function."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from visatide.functions import unescaping
from visatide.functions.arrays import bind
from visatide.functions.unescaping import unescape

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unescaping)

# These entities are very common in escaped markup. Their decoded characters cannot be part of another entity, so
# they can be replaced in the JVM first without double decoding.
_MARKUP_ENTITIES = ("&lt;", "&gt;", "&quot;")


def decode_entities(text: Column, source_html: Column | str) -> Column:
    """Decode each named and numeric entity once, as browsers do, leaving other ampersands unchanged.

    Only values containing an ampersand are sent to the Python UDF. If the ``source_html`` that ``text`` was
    extracted from has no ampersand, the check short-circuits without evaluating ``text``.
    """

    def decode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and unescape(value) for value in texts.to_pylist()], texts.type
        )

    def prepare_udf_input(raw_text: Column) -> Column:
        replaced = raw_text
        for entity in _MARKUP_ENTITIES:
            replaced = F.replace(replaced, F.lit(entity), F.lit(unescape(entity)))
        return F.when(raw_text.contains("&"), replaced)

    escaped = F.when(F.contains(source_html, F.lit("&")), bind(text, prepare_udf_input))
    return F.coalesce(F.arrow_udf(decode, StringType())(escaped), text)
