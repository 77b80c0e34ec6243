"""Build the team-game feature table from batter and pitcher box score lines."""
