"""Retail, promotion and player-tracking analytics as composable Spark DataFrame functions.

Subpackages:

* ``functions``  - column expressions shared by the operators (weeks, distances, hashing, statistics).
* ``sources``    - declared table schemas, readers and sinks (tables, CSV exports, file listings).
* ``operators``  - ``DataFrame -> DataFrame`` analytics: promotions, alerts, retail reports, pricing,
  geography, statistics, data quality, tracking features and contact models.
* ``plans``      - runnable jobs that read a folder of source tables, chain operators and write
  the stage tables a data team keeps.
* ``streaming``  - the incremental, restartable copy of the sales table.
"""

__version__ = "0.1.0"
