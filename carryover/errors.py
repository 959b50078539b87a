"""Exceptions for invalid input and failed deliveries."""


class MigrationError(Exception):
    """Base class for all data errors raised by this library."""


class SchemaMismatchError(MigrationError, ValueError):
    """An export or a target table doesn't match the expected schema."""


class RejectedInputError(MigrationError, ValueError):
    """A strict run found rows that a lenient run would quarantine."""


class DeliveryError(MigrationError, RuntimeError):
    """A delivery is missing or couldn't be completed."""


class ConcurrentModificationError(DeliveryError):
    """Another writer modified data that the load depends on. Nothing was loaded, so it is safe to retry."""
