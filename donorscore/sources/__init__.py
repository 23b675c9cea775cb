"""Sources and sinks: validated table reads, SQL extracts, JDBC, snapshots and the CSV export."""
