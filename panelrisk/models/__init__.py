"""Training, scoring, calibration and explanation as distributed jobs.

Rows stay on the executors; only models and their aggregate statistics are transferred.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed. This only
# works if the functions reference each other directly by name, not through module attributes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
