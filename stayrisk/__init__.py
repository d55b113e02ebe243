"""Spark jobs for hotel booking cancellation risk and guest segmentation."""

__version__ = "0.1.0"
