"""Sources and sinks: landed poll tables, JSON poll payloads, CSV archives, JDBC."""
