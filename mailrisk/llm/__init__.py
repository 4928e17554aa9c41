"""Operators that prepare text and embeddings for training language models.

Functions that run inside Spark's Python workers travel with the job by value, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
