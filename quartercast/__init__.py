"""Company earnings panels, EPS models and what-if forecasts on Apache Spark."""

__version__ = "0.2.0"
