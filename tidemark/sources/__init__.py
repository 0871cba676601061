"""Sources and sinks: landed topics, raw feed payloads, the lake, JDBC, CSV and the cache."""
