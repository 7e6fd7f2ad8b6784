"""Exceptions that abort a job before it publishes."""


class ForecourtError(Exception):
    """Base class for all Forecourt errors."""


class ConfigurationError(ForecourtError):
    """The Spark session is missing a required setting."""


class ConstraintViolation(ForecourtError):
    """New rows violate a table constraint."""


class MissingTable(ForecourtError, KeyError):
    """A required input table does not exist."""


class TableExists(ForecourtError):
    """The table to be created already exists."""


class StaleLayer(ForecourtError):
    """Another job published to the layer after this one opened it."""


class UnbalancedLoad(ForecourtError):
    """A load's control totals show that it lost or invented sales or money."""


class NotAppendOnly(ForecourtError):
    """Rows were replaced in a streaming source table, and the stream cannot retract them."""
