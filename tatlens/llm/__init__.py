"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring, mixing.

Functions that run on executors are sent along with the job, so the package
needs to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
