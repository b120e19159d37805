"""Sources and sinks: table contracts, the catalog of stored tables, CSV extracts and snapshots."""
