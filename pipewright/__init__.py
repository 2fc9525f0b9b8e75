"""pipewright: batch and streaming data jobs for a web shop, a Q&A forum, a
transaction API and a flight feed, written as Spark DataFrame plans.

Sub-packages:

* ``sources``    readers and writers (Parquet tables, CSV, JSON landings, JDBC,
                 versioned lake folders)
* ``functions``  column expressions (time parsing, lenient casts, JSON and
                 base64 decoding, URI parsing)
* ``operators``  table operators (keyed upsert, conditional update, keyed put,
                 constraint checks, validation rules)
* ``plans``      the analytical queries, one module per subject area
* ``streaming``  Structured Streaming jobs
* ``jobs``       end-to-end jobs that chain extract, land, transform and write
"""

__version__ = "0.1.0"
