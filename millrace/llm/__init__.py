"""Operators that turn a text corpus into training data for language models.

The operators take DataFrames and handle edge cases consistently:

- Null text is treated as empty, and texts are never truncated. Task memory scales with the longest
  single text, not with the size of the corpus.
- Ids may be null or duplicated. Each operator documents how it handles them.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
- An empty input produces an empty result with the usual schema.
- An input may be evaluated more than once, so it must be deterministic, like a stored table.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
