"""riverbank: lakehouse ingestion, change data capture and ledger reconciliation on Spark.

The library lands raw files, database dumps, replication-slot logs and paged API
responses; loads them into layered tables with declared schemas and file
lineage; keeps keyed replicas current from change streams; and refines bank
statement and credit-card exports into one reconciled ledger.

Every transform is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark's own expressions, so Catalyst can prune, push down and
pipeline the work. Sub-packages:

- ``functions``: column expressions (parsing, decoding, extraction).
- ``sources``: readers for raw files, dumps, change logs, JSON spools, JDBC and REST.
- ``sinks``: table and raw-zone writers.
- ``operators``: multi-column transforms (ledger layers, change ranking, merge, audits).
- ``streaming``: checkpointed Structured Streaming jobs.
- ``plans``: end-to-end jobs over a folder of landed tables.
"""

__version__ = "0.1.0"
