"""Sources and sinks: stored tables, CSV snapshots and reports, JDBC export."""
