"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They share these rules:

- Null text is treated as an empty string, and empty input produces empty output.
- Every row is a document, even if its ID is null or duplicated. Where order matters, null IDs sort
  last, and ties between duplicate IDs are broken deterministically by content.
- Other columns are ignored. An output column replaces any existing column with the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
