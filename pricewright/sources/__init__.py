"""Data I/O: declared schemas, files, service replies and stored tables."""
