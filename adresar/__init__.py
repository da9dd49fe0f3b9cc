"""Load a national address register from XML deliveries and search it with Spark."""

__version__ = "0.1.0"
