"""Price models: feature preparation, training, scoring, explanation, tracking and the registry."""

import sys

from pyspark import cloudpickle

# Only this package has code that runs inside tasks. Pickling it by value ships it with each
# task, so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
