"""spendcast: purchasing-spend curation, series selection, resampling and forecasting on Spark.

The library is organised by layer:

* ``sources``   -- typed readers and writers for the input tables and the written outputs.
* ``functions`` -- column expressions (text cleaning, booking-date parsing, calendar labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (curation, series, resampling,
  negative repair, per-series model fan-out, feature preprocessing, reports).
* ``plans``     -- runnable jobs that read a folder of tables and compose the operators.
* ``streaming`` -- Structured Streaming versions of the curation and upsert jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need only be
# installed where the job starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
