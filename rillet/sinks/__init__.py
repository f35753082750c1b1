"""Writers for the jobs' outputs: text folders, the console, Kafka topics,
relational tables, search indexes and list stores.

Every writer that can be retried is idempotent: rows carry ids derived from
their source record, and batch writers record which micro-batches they have
committed.
"""
