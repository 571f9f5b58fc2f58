"""Airline on-time analytics on Spark.

Clean flight records come in as text lines (batch files or a message topic) or as
CSV members of ZIP archives. The package parses them into one typed flight table
and answers the fixed on-time questions (busiest airports, most punctual carriers
overall, per airport and per route, weekday and route delays, the trips table and
two-leg itineraries) with DataFrame plans that run unchanged as batch jobs or as
Structured Streaming queries.

Subpackages:

* ``functions``  column expressions: record parsing, rounding, text formats.
* ``sources``    readers and writers: tables, archives, key/value text, keyed stores.
* ``operators``  reusable relational building blocks: aggregates, rankings, trips, lookups.
* ``plans``      end-to-end batch jobs composed from the operators.
* ``streaming``  the same jobs as incremental streaming queries.
"""

__version__ = "0.1.0"
