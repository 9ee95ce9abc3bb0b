"""Exceptions that callers may want to handle separately."""


class MalformedDeliveryError(ValueError):
    """A delivered file does not match its expected line format."""


class TableDefinitionError(ValueError):
    """An existing table's schema or key differs from what the job requires."""


class CheckpointMismatchError(RuntimeError):
    """A stream's tables were written with a checkpoint that is missing or has been replaced."""


class NoUsableModelError(RuntimeError):
    """No trained candidate has a finite validation error."""


class MissingModelError(LookupError):
    """No model of the requested rank is stored."""


class ExistingUserError(ValueError):
    """A sign-up profile uses the id of a user who already has ratings."""
