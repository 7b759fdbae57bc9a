"""Structured Streaming pipelines over a web-traffic topic.

:mod:`cumulus.streaming.traffic` holds the transformations; each accepts a
batch or a streaming DataFrame, so the same logic backs the live jobs and the
batch reports over a stored copy of the topic.  :mod:`cumulus.streaming.jobs`
starts the streaming queries with their checkpoints and sinks.
"""
