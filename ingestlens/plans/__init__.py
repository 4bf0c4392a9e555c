"""Entry points for running each job and report on a folder of captured tables.

A plan is a function that takes `(spark, data_dir)` and returns a DataFrame. Any output is written
to a new folder under `spark.checkpoint.dir`; the captured tables are never modified.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ingestlens.plans import dashboard, gateway, performance, sending, store, topic

Plan = Callable[[SparkSession, str], DataFrame]
