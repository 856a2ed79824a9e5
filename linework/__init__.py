"""PySpark jobs and operators for line-oriented text, logs and delimited records."""

__version__ = "0.1.0"
