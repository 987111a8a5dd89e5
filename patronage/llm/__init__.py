"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each operator's
docstring describes how it handles nulls, duplicate rows and extra columns. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
