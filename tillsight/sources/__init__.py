"""Sources and sinks: typed table scans, the post log, file exports and partitioned history."""
