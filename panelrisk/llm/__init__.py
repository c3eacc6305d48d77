"""Text preprocessing for language model training: extract, filter, deduplicate, tokenize.

Operators take and return DataFrames. Unless documented otherwise, each operator:

- returns one row per input row, including duplicates, so empty input gives empty output;
- overwrites existing columns with the same name as its output columns, and passes all others
  through unchanged;
- processes each text in full. A task holds about 1 MB of text at a time, or a single longer text;
- decodes invalid UTF-8 bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
