"""tidemark: product analytics for a subscription link marketplace, written as Spark jobs.

The library loads landed extracts (request logs, account and billing documents, fulfilment
tasks, web and search exports, behaviour snapshots and meeting transcripts) into Parquet
tables with repeatable incremental writes, normalises nested payloads and free text into
typed columns, and answers product questions (feature usage, filter adoption, order
reconciliation, recurring revenue, churn, transcript retrieval) as DataFrame plans that
Spark optimises and distributes.

Layout:

* ``sources``   -- table readers, file loaders and exporters, document tools, inventory.
* ``functions`` -- column expressions shared by the plans (classifiers, bands, parsers).
* ``operators`` -- table operators: de-duplication, skew-safe ordering, top-k, loads.
* ``plans``     -- the analytics, one module per subject.
* ``streaming`` -- Structured Streaming jobs.
* ``jobs``      -- one entry point per report, taking ``(spark, root)``.
"""

__version__ = "0.1.0"
