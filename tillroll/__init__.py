"""tillroll: Spark jobs that turn messy retail transaction feeds into analysis-ready tables.

The library is a set of lazy DataFrame operators (``tillroll.operators``),
column expressions (``tillroll.functions``), sources and sinks
(``tillroll.sources``), composed jobs (``tillroll.plans``) and streaming
variants (``tillroll.streaming``). ``tillroll.jobs`` exposes one function per
published result, each taking a SparkSession and a folder of input tables.
"""

__version__ = "0.1.0"
