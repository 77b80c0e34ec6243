"""Baseball analytics on Spark: team-game features, win models and home-run models."""

__version__ = "0.1.0"
