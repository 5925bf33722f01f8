"""Company fundamentals and share prices on Spark, from vendor downloads to a model of one-year returns."""

__version__ = "0.1.0"
