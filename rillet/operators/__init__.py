"""DataFrame operators: ordered prefix scans, windowed aggregation,
per-key sequences (pairs, segments, state machines), time-bounded sequence
patterns, lookups and routing."""
