"""Win model training and prediction on the team-game feature table."""
