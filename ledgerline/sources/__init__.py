"""Sources and sinks: source tables, the CSV lake, staging, the target table, JDBC."""
