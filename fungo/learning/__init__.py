"""Binary classifiers, cross-validation, hyperparameter tuning and model persistence."""
