"""Home-run models, experiments and predictions built from batted-ball data."""
