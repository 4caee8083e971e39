"""Credit propensity scoring from marketplace behaviour, on Spark."""

__version__ = "0.1.0"
