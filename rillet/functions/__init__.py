"""Column expressions shared by the jobs: splitting and trimming, JSON
decoding, risk scoring, time buckets and report rendering.  All are built-in
Spark expressions, so they run inside the JVM and whole-stage codegen."""
