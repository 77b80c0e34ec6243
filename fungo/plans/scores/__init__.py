"""Reports over the log of held-out predictions."""
