"""Exceptions raised by riskflow."""


class RiskflowError(Exception):
    """Base class for all errors raised by this package."""


class InvalidInput(RiskflowError):
    """An argument, config value or table is invalid for the job."""


class UnusableTrainingData(RiskflowError):
    """There are too few rows, or too few classes, to train or evaluate a model."""


class RunFailed(RiskflowError):
    """A training run failed and was recorded as failed. Chained from the original exception."""


class NoProductionModel(RiskflowError):
    """The registry's production alias is unset."""


class SizeLimitExceeded(RiskflowError):
    """A bounded result, such as the registry or a calendar, exceeds its size limit."""


class DatabaseFailure(RiskflowError):
    """A database connection or load failed after retries."""
