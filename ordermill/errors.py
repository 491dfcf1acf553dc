"""Exceptions for job failures that the user can act on."""


class OrdermillError(Exception):
    """Base class for all ordermill errors."""


class SchemaMismatchError(OrdermillError):
    """A source is missing columns declared in its table schema."""


class LoadAuditError(OrdermillError):
    """The number of rows written differs from the number of rows read."""


class VerificationError(OrdermillError):
    """The warehouse data does not match its source."""


class NotPublishedError(OrdermillError):
    """A required table or view does not exist in the warehouse."""


class TableNameConflictError(OrdermillError):
    """A warehouse table name conflicts with a managed table or view in the catalog."""


class SharedFolderError(OrdermillError):
    """A cluster session is not configured with a shared folder accessible to all executors."""
