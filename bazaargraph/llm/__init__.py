"""Training data for language models: filter, deduplicate, tokenize and shard a corpus.

Nothing else in the library depends on this package. Its built-in jobs are defined in ``queries``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
