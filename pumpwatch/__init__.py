"""Fuel-price analytics on Spark: ingest survey files, then build, validate and publish data marts."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers that run on executors are serialized with their tasks
# and the package need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
