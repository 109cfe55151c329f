"""catalogflow: keep multilingual string catalogs in sync with Spark.

The library flattens nested JSON catalogs into one long table of entries,
detects source strings added, changed or deleted since the last snapshot,
screens them, batches them into translation requests, validates the replies
and merges them into the flat target catalogs of every language. Every step
is a function from DataFrames to DataFrames; the modules that write state are
``sources.versioned``, ``sources.reports``, ``plans.sync`` and ``streaming``.
"""

__version__ = "0.1.0"
