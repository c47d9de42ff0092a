"""Structured Streaming jobs over the review export.

Every job reads review records as a stream (``sources.review_stream``), does
its work per micro-batch with Spark, and writes each batch's output under
``batch_id=<n>`` of its output folder, replacing that folder if the batch is
replayed. Together with the query checkpoint this lands every batch exactly
once across restarts. Readers resolve the logs (latest version per key, sums
of additive counts) with ordinary aggregates.
"""
