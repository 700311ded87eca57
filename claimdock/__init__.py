"""Load fixed-width claim files into typed tables with Spark, and maintain those tables."""

__version__ = "0.1.0"
