"""Structured Streaming queries that update tables as game reports and page captures arrive.

Reports can arrive months late and must still be counted exactly once, so no watermark is safe and
state is retained indefinitely. The games stream needs only one small row per game and uses Spark's
state store. The other streams join new data to history and keep their state in tables: each
micro-batch runs as a regular Spark job with skew handling, and reads back only the affected days,
or seasons and leagues.

Each stream is a function that takes a streaming DataFrame and returns a ``DataStreamWriter``.
The caller sets a trigger and starts the query.
"""
