"""Sources and sinks: declared schemas, raw readers and table writers."""
