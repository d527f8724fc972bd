"""Structured Streaming jobs that process snapshot rows as collectors deliver them.

Late-arriving rows always count towards their own ``p_day``, so there are no watermarks and state can
never be evicted. State is therefore kept in Parquet tables rather than the executors' state store,
and each micro-batch updates those tables idempotently so it can be safely replayed.
"""
