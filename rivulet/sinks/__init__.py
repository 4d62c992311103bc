"""Sinks: databases, key-value stores, search indexes, message topics.

Every writer runs on the executors, one connection per task, through a
caller-supplied client or connection factory, so the library does not tie a
job to one client package. Store writes are idempotent (SET, HSET, SADD,
index by id, upsert), so replaying a batch after a failure leaves the target
unchanged; list appends record their position to stay idempotent as well.
"""
