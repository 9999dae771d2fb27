"""gondola: retail price analytics on Spark.

Loads daily supermarket price feeds (nested ZIP archives of pipe-delimited
merchant, branch and price files), cleans and publishes them as Parquet
snapshots, and answers product search, product price detail and basket
comparison questions over them, one call at a time or for whole request logs.

Subpackages:

* ``gondola.functions`` - column expressions: ID cleaning, price parsing,
  LIKE-pattern handling, text folding.
* ``gondola.sources`` - feed line tables, member routing, archive and
  delimited-file readers.
* ``gondola.operators`` - the query operators (search, detail, basket, chain
  statistics, feed audits, request-log analytics).
* ``gondola.plans`` - multi-step jobs: snapshot load and publish, histories,
  upserts, batch request answering.
* ``gondola.streaming`` - Structured Streaming versions of the live jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks (archive and file decoding, text folding)
# travel with the task instead of being imported on the executor, so the
# package does not have to be installed on worker machines.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
