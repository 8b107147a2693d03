"""Jobs that write input rows to the given sinks and are safe to retry after a failure."""
