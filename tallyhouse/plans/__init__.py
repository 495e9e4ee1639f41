"""Batch jobs that load, refresh, update and export the warehouse.

A job that takes a `target` folder stores its tables there. Without one it uses a scratch folder
that exists for the lifetime of the Spark application.
"""
