"""User-written Python functions, run as Arrow-batched pandas UDFs.

Native expressions are always preferred; this module exists for logic a user brings as
Python.  A pandas UDF moves whole column batches through Arrow instead of one row at a time.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Functions of this module run inside Python workers; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(DoubleType())
def square(values: pd.Series) -> pd.Series:
    """The square of each value as a double; NULL stays NULL instead of raising."""
    return values.astype("float64") * values.astype("float64")
