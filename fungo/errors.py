"""Failures that a caller can act on."""


class FungoError(Exception):
    """Base of every error that the library raises on purpose."""


class SetupError(FungoError):
    """The session or an output location does not suit the job."""


class DataError(FungoError):
    """The input cannot give a meaningful result."""


class ModelError(FungoError):
    """A saved model is absent or unreadable."""
