"""Profile, clean, impute, featurise and model large tables with PySpark."""

__version__ = "0.1.0"
