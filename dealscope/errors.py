"""Error kinds, kept apart so callers can tell bad input from bad settings."""


class DealscopeError(Exception):
    """Base class of every error raised on purpose by this package."""


class SourceError(DealscopeError):
    """A source is missing, unreadable or does not match its schema."""


class ConfigError(DealscopeError):
    """A setting is unknown, missing or out of range."""


class DataError(DealscopeError):
    """The data cannot be processed as asked (empty input, leftover NULLs...)."""
