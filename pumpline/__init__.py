"""pumpline: a Spark-native lake for oil-well pump telemetry.

Raw per-well CSV exports (sensor readings, pump runs, stoppages) become
bronze tables with lineage, silver tables (readings matched to the pump run
that was operating, resampled onto a 10-minute grid and interpolated), and
gold tables (sensor coverage and daily text documents for retrieval).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
