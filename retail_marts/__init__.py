"""retail_marts: turn replicated retail tables into tested, analysis-ready marts on Spark.

The package is organised by what a piece of code is:

* ``functions``  - Column-level building blocks (time parsing, keys, flags, ratios).
* ``operators``  - DataFrame-to-DataFrame operators (clean, de-duplicate, flatten,
  merge, SCD2 history, checks, contracts, metrics).
* ``sources``    - reading raw tables and writing stored tables.
* ``plans``      - the named retail pipelines composed from the operators.
* ``streaming``  - Structured Streaming versions of the loads and monitors.

Every function returns a lazy DataFrame; Catalyst plans the whole job.
"""

__version__ = "0.1.0"
