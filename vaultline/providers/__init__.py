"""Token providers: the Spark vault (default) and a caller-supplied remote service."""
