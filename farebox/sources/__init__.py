"""Sources and sinks: typed table scans, command-log validation and writers."""
