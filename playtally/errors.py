"""Exceptions for failures that the user can fix."""


class PlaytallyError(Exception):
    """Base class for expected errors. The CLI prints them without a traceback."""


class InputNotFoundError(PlaytallyError):
    """An input table, export or watched directory does not exist."""


class NoTrainingRowsError(PlaytallyError):
    """No row has all the values required for training."""


class ModelSolverError(PlaytallyError):
    """The solver found no accurate solution for the given regularization penalty and labels."""


class ModelNotFoundError(PlaytallyError):
    """No saved model exists at the given location."""


class StorageError(PlaytallyError):
    """Using these storage locations would lose, hide or duplicate rows."""
