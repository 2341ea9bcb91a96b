"""vaultline: tokenize, resolve, export and reconcile sensitive identifiers on Spark.

Every job is a composition of DataFrame operators; clear values reach Python only when
a caller-supplied remote token service is used, and then only as distinct values.  The
optional subpackage ``llm`` prepares text for training language models.
"""

__version__ = "0.1.0"
