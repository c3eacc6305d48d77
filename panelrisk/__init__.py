"""Early-warning analytics for predicting and explaining entity exits in panel data."""

__version__ = "0.1.0"
