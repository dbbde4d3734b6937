"""almanac: demand forecasting and tabular machine learning on Spark DataFrames.

The package turns raw daily sales tables into a clean panel, builds calendar,
lag and rolling features, trains boosted-tree models, produces
multi-day recursive forecasts, and carries the smaller classification and
sparse-matrix table jobs that sit beside the forecasting work.

Subpackages
-----------
sources    readers and writers for the raw tables and the submission file
functions  column expressions (strict dates, calendar, safe ratios, labels)
operators  DataFrame -> DataFrame building blocks (windows, cleaning, splits,
           matrices, nearest neighbours, kernel SVM, boosted trees)
plans      whole jobs assembled from operators (panel, features, forecasts)
streaming  Structured Streaming versions of the sales ingest and store totals
"""

__version__ = "0.1.0"
