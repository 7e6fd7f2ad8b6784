"""Forecourt: a car dealership's sales warehouse, built as Spark jobs.

``tables`` declares the data model. ``functions`` contains column expressions, ``operators``
contains generic DataFrame algorithms and ``sources`` handles I/O. ``plans`` and ``streaming``
combine them into batch and streaming jobs.
"""
