"""Sources and sinks: the export, its manifest, star tables and the warehouse."""
