"""Custom exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """Raised when a job's data fails a quality check. The message names the check."""


class StageFailedError(RuntimeError):
    """Raised when a stage of the daily run exhausts its retries. Chained from the last failure."""
