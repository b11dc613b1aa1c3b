"""Load, maintain and analyse tables of per-minute price bars with Spark."""

__version__ = "0.1.0"
