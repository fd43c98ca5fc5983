"""Structured Streaming versions of the ingestion jobs.

Each stream appends every micro-batch's partial states through ``foreachBatch``
(``quillcast.sources.batches``); a batch repeated after a restart counts once, so
no delivery is lost or counted twice, and no batch rewrites earlier ones.
No watermark drops late rows: late deliveries and corrections merge into their
key whatever their delay.
"""
