"""PySpark jobs that turn messy business exports into sales, arrears and catalog reports."""

__version__ = "0.1.0"
