"""Operators that prepare text and vectors for training language models.

Their task functions are shipped to the workers by value, so the package needs
to be installed on Spark's driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
