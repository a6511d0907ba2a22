"""tillsight: retail point-of-sale analytics on Spark.

Sales, profit and end-of-day reports, ledgers for stock, customer credit and the
till's cash fund, bulk checkout and upkeep jobs over form-post logs, and live
figures kept current with Structured Streaming. Every operator is a function
from DataFrames to DataFrames; the ``plans.jobs`` module binds them to stored
tables.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run on executors (sequential folds) are
# shipped with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
