"""Subscriber billing and customer-value analytics on Apache Spark.

Package layers, each depending only on those listed before it:

``functions``   column expressions: JSON values, timestamps, money, event predicates
``operators``   DataFrame-to-DataFrame transformations
``sources``     topics, data lakes, snapshots, SQL databases and operational state
``models``      customer segmentation and risk models
``plans``       batch jobs that take sources and targets
``streaming``   continuous jobs on Structured Streaming
``queries``     every job and report as a function of a session and a data directory
``llm``         optional: text and embedding preprocessing for language-model training
"""

__version__ = "0.1.0"
