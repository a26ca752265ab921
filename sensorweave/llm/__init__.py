"""Prepare text corpora for language-model training: archives, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each task, so
executors need only the third-party dependencies installed, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
