"""Spark pipelines for retail transactions: message ingestion, sales tables and question answering."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so this package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
