"""Table sources and sinks: the payment tables, file formats, JDBC and scratch space."""
