"""Structured Streaming jobs that incrementally update a store's tables as files arrive.

Each ``start_*`` function starts a query on a source folder and a store. The matching ``stream_*`` function
replays a stored table through that query and returns the result, for backfills and validation.

Recordings are uploaded days or years after they are made, so no job uses a watermark or drops late data.
"""
