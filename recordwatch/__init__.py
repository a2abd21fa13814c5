"""recordwatch: find running records in dated competition results and audit stored record markers.

The package is organised as Spark DataFrame building blocks:

* ``sources``   - reading the input tables, writing output tables, ingest with quarantine.
* ``functions`` - column expressions (activity codes, time zones, markers, attempts).
* ``operators`` - DataFrame -> DataFrame steps (round dating, baselines, running records,
  reconciliation, statistics, data-quality checks).
* ``plans``     - whole jobs over a folder of tables, one function per query.
* ``streaming`` - Structured Streaming jobs that keep records and bests current.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
