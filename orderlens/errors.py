"""Error types raised by validators and jobs."""


class SchemaError(ValueError):
    """The input lacks required columns or has no rows."""


class DataQualityError(RuntimeError):
    """Data violates a quality rule, or a stored table is unusable."""
