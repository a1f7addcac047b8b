"""Spatial hotspots, transaction reports and text-line processing on PySpark."""

import sys

from pyspark import cloudpickle

from gridtally.grid import COARSE_GRID, FINE_GRID, Grid

__all__ = ["COARSE_GRID", "FINE_GRID", "Grid"]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
