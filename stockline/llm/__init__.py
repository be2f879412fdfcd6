"""Operators that turn raw text and vectors into training data.

Each module holds one operator with its general interface and, at the end, a
``*_job(spark, folder)`` function that runs it over a folder of tables.
Python code of this package is shipped to Spark's workers by value, so they
need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
