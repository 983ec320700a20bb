"""Output sinks: catalog tables and the raw log archive."""
