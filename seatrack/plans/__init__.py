"""Named jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

* ``ingest`` -- feed capture, keyed log, bronze landing and log audits.
* ``silver`` -- conformed positions, quarantine and static records, and their checks.
* ``gold``   -- dark periods and tanker indicators.
* ``history`` -- episodes, stays, voyages and meetings over weeks of positions.
* ``fleet``  -- the current fleet snapshot, rollups, lists and cards.
* ``export`` -- the metrics document.
* ``refresh`` -- the end-to-end refresh into a lake folder.
"""
