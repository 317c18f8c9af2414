"""Patron features and subscription propensity scores on Spark."""

from encore.errors import InputError
from encore.settings import Boosting, Settings

__all__ = ["Boosting", "InputError", "Settings"]
