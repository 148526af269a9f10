"""cinespark: a PySpark engine for a film catalogue fed from a movie API.

Ingest movie JSON in batch or as a stream, keep the catalogue clean and
keyed, browse it, chart it, and recommend similar films for one title, a
log or stream of requests, or the whole catalogue. See ``cinespark.jobs``
for runnable jobs and ``cinespark.operators`` for their logic.
"""

__version__ = "0.1.0"
