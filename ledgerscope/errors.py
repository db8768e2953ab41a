"""Exceptions that abort a job before it writes its output."""


class LedgerscopeError(Exception):
    """Base class for all Ledgerscope exceptions."""


class ColumnMappingError(LedgerscopeError):
    """A required input column is missing or ambiguous."""


class FilterError(LedgerscopeError):
    """A filter or field list references an unknown field or operator."""


class RoutingError(LedgerscopeError):
    """Rows cannot be assigned to exactly one user."""


class SettingsError(LedgerscopeError):
    """Indicator settings cannot be saved or loaded."""


class UnknownTableError(LedgerscopeError):
    """The requested table does not exist."""


class UnsafePathError(LedgerscopeError):
    """Writing to a path would destroy files, or the path is not visible to every executor."""


class ValidationError(LedgerscopeError):
    """An integrity check failed."""
