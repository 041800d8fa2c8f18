"""gensight: generator-set telemetry analytics on Spark.

Devices (engine-generator sets) publish JSON messages: status (online/offline),
operation start/stop, electrical and environmental readings. This package turns
the landed message tables and the raw broker feed into run durations, device
status, keyed master tables, dimensions, fault rows, feature vectors and
owner/city/fleet reports, as DataFrame jobs that Catalyst plans and Spark runs.

Layout:

* ``functions``  column expressions (number parsing, id parsing, JSON checks)
* ``sources``    table and feed readers, keyed tables, topics, export marks
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      end-to-end batch jobs: ``job(spark, base, ...) -> DataFrame``
* ``streaming``  Structured Streaming jobs over the same operators
"""

__version__ = "0.1.0"
