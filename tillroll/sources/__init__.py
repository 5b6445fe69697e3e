"""Sources and sinks: reading the raw feeds and publishing tables and files."""
