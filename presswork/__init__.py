"""presswork: build, curate and score a news-summarization corpus on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions (``operators``, ``functions``, ``sources``), end-to-end jobs over a
folder of tables (``plans``) and Structured Streaming jobs (``streaming``).
"""
