"""PySpark jobs for ad reach, inactivity alerts and database loads over message streams."""

__version__ = "0.2.0"
