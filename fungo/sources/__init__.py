"""Data I/O: schema definitions, files, persisted tables and the shared scratch directory."""
