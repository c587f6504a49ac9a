"""Order analytics on Spark: streams raw JSON files into Bronze, Silver and Gold tables."""

__version__ = "0.1.0"
