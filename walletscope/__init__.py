"""walletscope: transaction analytics for a digital-wallet star schema on Spark."""

__version__ = "0.3.0"
