"""Exceptions for expected job failures. The CLI prints them without a traceback."""


class JobError(RuntimeError):
    """A job cannot proceed with the given data or configuration."""


class EmptyDatasetError(JobError):
    """A required dataset contains no usable images."""


class ModelNotFoundError(JobError):
    """A required model is missing from the registry or the model store."""


class RegistryError(JobError):
    """A registry update was rejected or did not have the intended effect."""


class InvalidEnvironmentError(JobError):
    """An environment's variables are not valid for a training run."""


def require_positive(**counts: int) -> None:
    for name, count in counts.items():
        if count < 1:
            raise JobError(f"{name} must be at least 1, not {count}.")
