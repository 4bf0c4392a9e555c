"""Operators that turn a table of documents into training data for language models.

Documents have `doc_id` and `text` columns. Every operator processes the full text and treats null
text as empty. IDs may be null or duplicated, and empty input produces empty output. An output
column replaces an input column of the same name; all other input columns are left unchanged,
regardless of their names.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the array code with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
