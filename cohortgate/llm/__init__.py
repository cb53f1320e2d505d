"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need numpy, pyarrow and the tokenizer libraries installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
