"""Data sources and sinks: topics, table directories and the shared scratch directory."""
