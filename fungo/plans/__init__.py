"""Baseball jobs and queries, with one package per data domain."""
