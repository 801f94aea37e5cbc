"""Incremental jobs over landing folders with Structured Streaming.

Each job reads files as they land (``readStream`` in batches of limited size),
keeps its progress in a checkpoint folder, and writes every micro-batch so that
running a batch again replaces its own output instead of adding to it. A stop
and restart therefore neither loses nor repeats rows.
"""
