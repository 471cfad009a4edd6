"""Operators that prepare training data for language models: cleaning, deduplication,
decontamination, archiving, formatting and packing of document corpora."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the task, so executors need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
