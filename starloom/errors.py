"""Exceptions that callers may want to handle separately."""


class CatalogError(Exception):
    """Base class for all library-specific errors."""


class ColumnError(CatalogError):
    """An export is missing required columns or has conflicting column names."""


class TargetNotEmptyError(CatalogError):
    """An initial load was run against a target that already contains tables."""


class PublishConflictError(CatalogError):
    """A concurrent writer published to the target during this operation."""


class AuditError(CatalogError):
    """The rows to be published violate a key, referential integrity or vector constraint."""


class EncoderUnavailableError(CatalogError):
    """The selected text encoder or its model cannot be loaded."""


class EncoderMismatchError(CatalogError):
    """The selected encoder differs from the one that produced the target's embeddings."""


class DatabaseExportError(CatalogError):
    """The rows in the database do not match the exported rows."""
