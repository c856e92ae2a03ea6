"""Data quality checks, preventive controls and management reporting for a life insurer's book, on Spark."""

__version__ = "0.1.0"
