"""Reference ranges for acoustic bat records, built on PySpark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and ``sources``
contains readers and writers. ``plans`` and ``streaming`` combine them into batch and streaming jobs.
"""

from refrange.session import build_session
from refrange.sources.store import Store

__all__ = ["Store", "build_session"]
