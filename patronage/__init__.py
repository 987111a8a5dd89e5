"""Customer segmentation and lifetime value on Spark."""

__version__ = "0.1.0"
