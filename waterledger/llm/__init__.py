"""Preparing text corpora and vectors for training language models.

Each module holds one operator: a function from DataFrames to DataFrames
and, beside it, the job that applies it to a folder of tables.  Nothing
else in the library imports this subpackage.

Functions that run in Python workers need this package there: workers that start
with the driver's ``PYTHONPATH`` import it, and keep what they have cached from
task to task.  Where that path lacks it, the functions travel by value.
"""

import os
import sys

from pyspark import cloudpickle

_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

if _ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
