"""Prepare a text corpus for training language models: filter, deduplicate, scrub, mix and shard it.

Operators take DataFrames. Unless documented otherwise, documents must have ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
