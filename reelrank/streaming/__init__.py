"""Structured Streaming implementation of the service, backed by a store.

``writers`` defines the queries, which accept any streaming source and run with any trigger.
``inbox`` provides a file source for them, and ``jobs`` replays recorded calls through both.
"""
