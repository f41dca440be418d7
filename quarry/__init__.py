"""quarry: Spark jobs for access-log analytics, storage-format comparison and
dataset audits.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
writers, listings), ``operators`` (DataFrame-to-DataFrame steps), ``plans``
(end-to-end jobs) and ``streaming`` (Structured Streaming jobs).
"""
