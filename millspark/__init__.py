"""A coil warehouse and sensor analytics for rolling mills, on Apache Spark."""

__version__ = "0.1.0"
