"""Card settlement analytics on Spark: load statements, reconcile deposits, analyse fees."""

__version__ = "0.1.0"
