"""tubelens: watchlist analytics for video channels on Spark.

Landed snapshots of channels and videos become a typed, replay-safe history
(silver), a star schema with rankings, growth and engagement marts (gold),
serving views for a dashboard, and telemetry about the collection runs.
Every transform is a function from DataFrames to DataFrames built from
Spark's built-in operators, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
