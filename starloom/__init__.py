"""starloom: build and audit a dimensional (star-schema) warehouse with Spark.

From flat source tables and one model declaration, starloom profiles the raw
data, builds calendar, conformed, derived and junk dimensions with dense
repeatable surrogate keys, loads the fact and bridge tables, removes or flags
duplicate records, and reports key integrity, completeness, value ranges and
day-to-day volume.  Every operator is a ``DataFrame -> DataFrame`` function made
of built-in Spark expressions, so Catalyst plans and distributes all the work.

Package layout:

* ``model``       -- the declaration of a star (dimensions, fact, bridge, keys).
* ``sources``     -- reading source tables, writing and publishing warehouse tables.
* ``functions``   -- column expressions: defaults, calendar attributes, rounding.
* ``operators``   -- the reusable operators: profiling, keys, dimensions, facts,
                     checks, deduplication, completeness and time checks.
* ``plans``       -- end-to-end jobs: build the warehouse, audit and repair it,
                     incremental loads and the analytical reports.
* ``streaming``   -- Structured Streaming loads of the fact and the company list.
"""

__version__ = "0.1.0"
