"""Quality-gated loading, modelling and monitoring of order data on Spark."""

__version__ = "0.1.0"
