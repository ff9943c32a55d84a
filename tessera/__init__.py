"""tessera: batch and streaming analytics over line-oriented text data on Apache Spark."""

__version__ = "0.1.0"
