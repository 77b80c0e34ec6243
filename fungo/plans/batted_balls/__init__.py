"""Build and profile clean batted-ball tables from the pitch feed and landed files."""
