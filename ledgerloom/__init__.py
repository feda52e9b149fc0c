"""Spark-native operators for preparing, checking and reconciling business data.

The package is organised by role:

* ``functions``  - column expressions (blank tests, number and date parsing, key cleaning).
* ``sources``    - loading tables, splitting delimited text lines, sinks.
* ``operators``  - DataFrame -> DataFrame operators (cleaning, profiling, joins,
  reconciliation, reshapes, rule checks, form fields, response grids).
* ``plans``      - named jobs that read a folder of tables and compose operators.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
