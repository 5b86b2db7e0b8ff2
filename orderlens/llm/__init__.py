"""Text preprocessing for language-model training: filtering, deduplication, resampling, tokenising, packing and search.

Every operator takes and returns DataFrames. Spark handles partitioning, shuffles and joins; the modules in
``kernels`` provide the array routines that each task runs on a bounded block of rows.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output columns, replacing
any with the same name. Null text is treated as empty, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need its dependencies installed, but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
