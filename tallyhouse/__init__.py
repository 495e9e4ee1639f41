"""Tallyhouse: a sales warehouse on Spark, from raw CRM and ERP feeds to reports and models."""

__version__ = "0.1.0"
