"""Mutual-fund analytics on Spark: from raw price files to returns, risk, ranks and exports."""

__version__ = "0.1.0"
