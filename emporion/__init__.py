"""Spark-native analytics for a marketplace's landing data.

The package loads raw CSV and REST deliveries, cleans, fingerprints and
deduplicates them, rebuilds a star-schema warehouse, publishes sales and
delivery reports, profiles visitor sessions and trains purchase-intent models.
Every job is a function from DataFrames (or table paths) to DataFrames.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
