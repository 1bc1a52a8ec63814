"""Build keyed business reports from dirty text files and CDC feeds with Apache Spark."""

__version__ = "0.1.0"
