"""Operators that turn a corpus of documents into training data for a language model.

Documents are the rows of a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Other columns pass through, including nulls. An output column overwrites an input column of the same name.
- Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
