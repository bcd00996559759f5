"""Spark jobs for the life cycle of an image classifier: dataset, training, registry, scoring and monitoring."""

__version__ = "0.1.0"
