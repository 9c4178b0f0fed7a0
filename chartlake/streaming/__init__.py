"""Structured Streaming jobs that update tables incrementally as data arrives.

Snapshots can arrive days late and must still be processed, so no watermark is safe and a state
store could never evict a key. These streams keep their state in partitioned tables instead, and
each micro-batch reads only what it needs. Since Spark treats the queries as stateless, they can
also use adaptive query execution and increase their partition count between restarts.
"""
