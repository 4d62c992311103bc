"""rivulet: event analytics on Spark DataFrames and Structured Streaming.

The library turns raw event tables and streams (sensor readings, shop
clickstreams, ad clicks, app-store marketing events, order payments with bank
receipts, free text and raw log files) into keyed running aggregates, time and
count windows, watermarked event-time counts, two-log payment reconciliation
and ready-made clickstream reports, and writes results to databases,
key-value stores, search indexes and message topics.

Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs compose
with ``df.transform``; order-sensitive operators take an explicit order column
(``seq``) because a DataFrame has no arrival order of its own.
"""

__version__ = "0.1.0"
