"""crmlake: CRM and spreadsheet exports turned into warehouse-ready reports on Spark.

The library is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``crmlake.sources``   reading exports, landing and scanning lake snapshots, warehouse sinks
* ``crmlake.functions`` lenient text parsers and the report's business rules as Column expressions
* ``crmlake.operators`` cleaning, grid reshaping, lookup joins, change-feed merging, sketches
* ``crmlake.plans``     the jobs: ingest, reports, audits and analyses built from the operators
* ``crmlake.streaming`` the change feed processed as a Structured Streaming query
"""

__version__ = "0.1.0"
