"""Sources and sinks: tables, message topics, change feeds, files and JDBC."""
