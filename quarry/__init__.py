"""quarry: Spark-native jobs that take raw business tables to reports and regression models.

The package is organised by what a piece of code works on:

* ``quarry.sources``   -- reading tables with declared schemas, files, databases; writing sinks.
* ``quarry.functions`` -- column expressions (calendar keys, text, arrays, statistics).
* ``quarry.operators`` -- reusable ``DataFrame -> DataFrame`` operators (relational helpers,
  profiling, encoding, modelling).
* ``quarry.plans``     -- the jobs themselves, each a function of ``(spark, tables_dir)`` that
  reads the raw tables and returns the result DataFrame.
* ``quarry.streaming`` -- incremental versions of the weekly roll-ups.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
