"""Generic distributed operators with no baseball-specific logic."""
