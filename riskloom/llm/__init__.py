"""Operators that prepare text corpora for training language models.

Their Python functions run inside Spark tasks; they are shipped by value, so executors need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
