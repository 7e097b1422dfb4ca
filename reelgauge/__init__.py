"""Compare film catalogues by their audience ratings using Spark."""

__version__ = "0.1.0"
