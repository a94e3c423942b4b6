"""Spark jobs that turn phone Wi-Fi survey logs into positioning training data.

Subpackages:

* ``sources`` - readers and writers of the raw feeds, the scan table, the
  area lists and the exported dataset;
* ``functions`` - column expressions (number parsing, time zones, geometry);
* ``operators`` - DataFrame-to-DataFrame steps of ingest and dataset build;
* ``plans`` - end-to-end jobs and the named queries over a table folder;
* ``streaming`` - the same ingest and counters as Structured Streaming jobs.
"""

__version__ = "0.1.0"
