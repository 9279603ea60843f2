"""playmart: a listening-activity warehouse built on PySpark.

The package loads an app event log and a song catalogue into typed staging
tables, builds a star schema (one play fact, four dimensions) and answers
analytic questions over it.  Every builder is a ``DataFrame -> DataFrame``
function on stock Spark; only the modules under ``sources`` and the
``Warehouse`` class touch storage.
"""

__version__ = "0.1.0"
