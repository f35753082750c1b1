"""Structured Streaming forms of the jobs: stateful per-key operators kept in
checkpointed state, watermarked event-time windows, and micro-batch jobs that
refresh a dimension and write to idempotent sinks."""
