"""Prepare collected text as training data for language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follows the same rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Other columns are never read, so their names cannot conflict. Filters pass them through unchanged.
- Rows with the same ``doc_id`` are treated as duplicates of one document.
- Operators that compare documents or report positions within them exclude rows with a null ``doc_id``.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
