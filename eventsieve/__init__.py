"""eventsieve: ingest, validate and summarise user-created signup events on Spark.

Subpackages:

* ``functions``: column-level building blocks (binary Avro framing, UTC time).
* ``operators``: DataFrame -> DataFrame steps (normalize, wire, quality,
  metrics, audit) that work on batch and streaming input alike.
* ``sources``: table readers, the schema registry, file and JDBC sinks.
* ``plans``: whole jobs over a folder of tables (consumer, producer, summary,
  landed-table and topic audits).
* ``streaming``: the same jobs as checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
