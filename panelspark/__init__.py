"""panelspark: Spark-native ELT for annual indicator panels.

Observations are keyed by entity, year and indicator. The package ingests
paginated JSON responses into an append-only raw log without re-adding records
it already holds, resolves revisions to their newest version, pivots long data
to wide, builds a star schema with deterministic hash keys, derives lag and
growth features, checks data quality, and analyses the revision history.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL expressions, so Catalyst plans and distributes
the work.
"""

__version__ = "0.1.0"
