"""Sources and sinks: table folders, the raw JSON store, JDBC, feeds and map files."""
