"""Streaming jobs: routed storage events, landed-file ingestion, windowed
trip metrics, driver sessions and run-failure alerts.  The same operators
accept batch and streaming DataFrames where the semantics allow."""
