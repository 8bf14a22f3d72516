"""vecmatch: product-similarity, text-vector and trip-feature jobs on Spark DataFrames.

Every public function takes and returns DataFrames and keeps the heavy work on the
cluster. Sub-packages:

* ``functions``  column expressions (text cleaning, vector maths, UTC time fields)
* ``sources``    readers and writers: CSV, word-vector files, keyed feature tables, model store
* ``operators``  DataFrame-to-DataFrame operators (text, embeddings, similarity, windows, models)
* ``plans``      the scheduled jobs and named queries, bound to a folder of input tables
* ``streaming``  Structured Streaming versions of the ingest, feature and scoring jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Arrow-batched UDFs and grouped
# maps) are shipped by value, so executors need no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
