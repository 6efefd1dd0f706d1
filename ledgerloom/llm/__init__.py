"""Operators that prepare a text corpus for training language models.

They take a DataFrame with `doc_id` and `text` columns, both of which may contain duplicates and nulls. Operators
named `with_...` preserve all rows and columns and add their own columns, replacing any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
