"""Operators that prepare text and embedding corpora for model training.

Functions of this package travel to the executors by value, so a cluster needs
only the public libraries they use (numpy, pyarrow, pandas, xxhash, tiktoken),
not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
