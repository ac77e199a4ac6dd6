"""Extract contract budgets and billing rates from folders of Excel workbooks with Apache Spark."""

__version__ = "0.1.0"
