"""Vessel position analytics on Spark: ingest AIS reports, clean tracks and find close encounters."""

import sys

from pyspark import cloudpickle

from seatrack.settings import SearchSettings

# Pickle the few Python functions that run in tasks by value, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SearchSettings"]
