"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- They read columns by fixed names (`doc_id`, `text`, ...) and return one row per input row, so empty
  input produces empty output and duplicate rows are preserved.
- Other columns are passed through regardless of name, except that output columns overwrite any of the same name.
- Texts are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
