"""Table schemas, file readers and writers, and tables kept by batch."""
