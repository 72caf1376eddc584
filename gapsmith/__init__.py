"""Build, evaluate and train on fill-in-the-middle code completion datasets with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
