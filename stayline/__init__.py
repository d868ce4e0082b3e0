"""Customer retention analytics on Spark: churn prediction and retention action recommendations."""

__version__ = "0.1.0"
