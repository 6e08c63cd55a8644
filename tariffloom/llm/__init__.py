"""Text and embedding preprocessing for language-model training.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. Operators that add columns overwrite those with the same name and
preserve the rest. Inputs may be evaluated more than once, so pass a materialized table or a
checkpoint rather than an expensive or unordered query.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
