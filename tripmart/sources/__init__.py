"""Sources and sinks: declared-schema readers, the warehouse store and CSV hand-offs."""
