"""Audience segmentation and campaign delivery on Spark.

The package selects the renters a re-engagement campaign may contact, stages
each day's audience as a replaceable partition, gates a send on the size of
that audience against recent history, delivers it in parallel batches through
a client the caller supplies, and reports on every step from the stored
tables. Every job is DataFrame code on the public PySpark API.

Layout:

* ``sources``   declared schemas, table readers and writers (stage, ledger, run log, CSV)
* ``functions`` column expressions: time arithmetic, audience predicates, classifiers
* ``operators`` DataFrame-to-DataFrame building blocks (segment, validate, score, batch, deliver, report)
* ``plans``     runnable jobs that read a folder of tables and return one DataFrame each
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
