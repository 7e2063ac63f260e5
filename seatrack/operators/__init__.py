"""DataFrame -> DataFrame operators, shared by batch and streaming jobs.

* ``bronze``  -- subscription filter, keyed log records, landing.
* ``conform`` -- parsing, quality gate, quarantine, dedup, flag and destination.
* ``audits``  -- log keys, skew, delays and duplicate checks.
* ``tracks``  -- reporting gaps, cadence, dark periods (skew-safe).
* ``spells``  -- over-speed episodes, stays, voyages between regions.
* ``encounters`` -- vessels side by side, and who was heard near a dark period.
* ``tankers`` -- tanker set, hourly flow, track summaries, floating storage.
* ``fleet``   -- latest rows, fleet snapshot, regional rollups, top-k.
* ``report``  -- headline rows, cards, brief, profile, metrics document.
"""
