"""seatrack: vessel radio (AIS) analytics as Spark DataFrame jobs.

Layers, from raw to reported:

* ``sources``   -- reading the frame log, stored tables and lookup dimensions; sinks.
* ``functions`` -- ``Column -> Column`` rules (ids, times, destinations, ship types, geometry).
* ``operators`` -- ``DataFrame -> DataFrame`` transformations shared by batch and streaming.
* ``streaming`` -- the incremental bronze and silver jobs (watermark, cross-batch dedup).
* ``plans``     -- named jobs over a folder of tables, and the end-to-end refresh.

Every rule is a built-in Spark expression, so plans stay inside whole-stage code
generation and need no Python workers.
"""

__version__ = "0.1.0"
