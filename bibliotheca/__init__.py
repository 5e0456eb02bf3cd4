"""Spark jobs for loading, checking and publishing a lending library's data.

The package is organised by the kind of work:

* ``sources``   - reading extracts, versioned snapshots, the review stage and replication
* ``functions`` - column expressions (exact penalty fees, masks, phone numbers, JSON splitting)
* ``operators`` - DataFrame -> DataFrame transformations (reviews, loans, penalties, audits, ...)
* ``plans``     - jobs that read an extract folder, run operators and write results
* ``streaming`` - the incremental review ingest built on Structured Streaming
"""

__version__ = "0.1.0"
