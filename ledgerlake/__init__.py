"""ledgerlake: loading and exporting the tables of a layered banking warehouse on Spark.

Extract files (delimited text in UTF-8, Windows-1251 or Windows-1252) are read as
splittable byte lines, parsed into records, cleared of missing-value markers,
typed, date-normalised and written to catalog tables by append or safe full
refresh. Reporting marts are exported to CSV and re-imported without loss of
decimal precision, and every job run is recorded in an append-only event log.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
