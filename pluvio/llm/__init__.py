"""Operators for preparing text corpora: fingerprints, tokens, near-duplicates, classifiers, personal data, search and mixing.

Functions that run inside tasks are shipped with the job, so executors need
NumPy, pandas, PyArrow and regex, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
