"""geopulse: geotagged social posts on Spark, in batch and as streams.

The package collects posts that carry tracked hashtags, turns topic messages
into validated geo documents, keeps the latest version of each post, and
answers dashboard questions over the stored documents: totals, facets, map
counts, time histograms, period-over-period change, text and spatial filters.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch jobs and Structured Streaming.
Jobs in :mod:`geopulse.plans` read the tables from a folder and call them.
"""

__version__ = "0.1.0"
