"""Batch and streaming analytics for video-game sales on Apache Spark.

The packages are layered in this order: ``functions`` (column expressions), ``storage``
(directories and output tables), ``sources`` (inputs), ``operators`` (DataFrame transformations),
``model`` (the sales model), ``streaming`` (long-running jobs) and ``plans`` (built-in jobs).
"""
