"""Operators that turn a raw text corpus into training data.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as empty, a null ID is treated as a regular ID, and text is not truncated;
- rows with the same ID and text count as one document, and each gets that document's result;
- other columns pass through, except that an output column overwrites one of the same name;
- empty input produces an empty result with the same columns.

Task code is pickled by value, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
