"""sluice: capture JSON event streams into compact archives, restore them and report what storage costs.

Every job is a Spark plan over DataFrames. The package is split by role:

* ``sluice.functions`` - column expressions: base64 and UTF-8 decoding, MessagePack ``bin`` frames,
  content keys, zlib deflate/inflate and JSON checks.
* ``sluice.sources`` - readers: the message bus (streaming), archive scans in every stored format.
* ``sluice.sinks`` - writers: archives, result tables, appends, compaction, merges.
* ``sluice.operators`` - DataFrame -> DataFrame jobs: payload projections, validation, reports,
  checkpoint analytics, sensor and customer payload extraction.
* ``sluice.streaming`` - Structured Streaming capture, deduplication, windows and publishing.
* ``sluice.plans`` - end-to-end jobs over a folder of input tables, one function per job.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the package's UDF code with each task instead of importing it on the workers, so jobs run on
# executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
