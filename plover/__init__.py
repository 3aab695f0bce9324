"""plover: statistical analysis of large tables with PySpark.

The package is a set of plain functions from DataFrames to DataFrames (or
Columns).  Every pass over rows runs on Spark; only model-sized state (a few
small matrices) ever reaches the Spark driver.

Sub-packages
------------
sources    readers and writers: delivered CSV lines, text files, snapshots,
           keyed stores, workbooks, JDBC tables
functions  column expressions: text cleaning, seeded hashes, clamping, labels
operators  reusable relational and statistical operators: exact order
           statistics, histograms, densities, smoothers, contours, row
           numbering, user-function wrappers
models     linear models by sufficient statistics, iterative solvers,
           cross-validation, support-vector regression, bootstrap
plans      the named analysis jobs over the flight, storm, panel, terrain,
           gauge, station and document tables
streaming  jobs that follow files as they arrive
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]

# Functions of this package that run inside Python UDFs on executors are
# shipped by value, so executors need not have the package installed.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
