"""Sources and sinks: tick tables, the topic, lakehouse settings and user SQL."""
