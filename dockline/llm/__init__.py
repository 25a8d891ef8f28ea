"""Preparing a training corpus: ten operators over documents and web pages, and their pipeline.

Each module holds one operator with its own general interface, and one named job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.

The functions that run inside Python tasks are pickled by value, so executors
need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
