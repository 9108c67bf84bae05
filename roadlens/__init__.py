"""roadlens: road-traffic position reports and text word counts as Spark DataFrame jobs.

The library is a set of DataFrame-to-DataFrame operators (``roadlens.operators``),
readers and writers (``roadlens.sources``), column expressions
(``roadlens.functions``), batch jobs that write outputs (``roadlens.plans``) and
Structured Streaming jobs (``roadlens.streaming``).  ``roadlens.catalog`` names
every query as a function of ``(spark, folder)`` over a folder of tables.
"""

__version__ = "0.1.0"
