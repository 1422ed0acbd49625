"""Operators that prepare text for training language models.

Functions of this package that run in Python on executors are sent along with
the job, so the executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
