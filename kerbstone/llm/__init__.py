"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a separate document, even if its ``doc_id`` is null or duplicated;
- other columns pass through, except that an output column overwrites one of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
