"""Box-score analytics for American college football, built on PySpark."""

__version__ = "0.1.0"
