"""Production-cycle analytics for manufacturing lines, on Apache Spark."""

__version__ = "0.1.0"
