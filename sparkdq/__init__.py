"""sparkdq: data-quality checks for anti-money-laundering tables, on Spark."""

__version__ = "0.1.0"
