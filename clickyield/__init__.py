"""Turn ad-click logs into conversion scores on Spark."""

__version__ = "0.1.0"
