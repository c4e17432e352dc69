"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an
operator preserves all input rows and columns and adds its own, overwriting any with the same name.
IDs may be null or duplicated, so rows are identified by the combination of ID and text.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors need only third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
