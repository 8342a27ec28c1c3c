"""Structured Streaming jobs over a message feed.

Every job reads a streaming DataFrame of ``(msg_id, received_at, payload)``,
keeps its progress in a checkpoint folder and writes idempotently, so a
stopped or failed job restarted on the same folders neither loses nor
repeats a micro-batch. Jobs trigger every 10 seconds by default; pass
``available_now=True`` to process what is there and stop.
"""
