"""Structured Streaming jobs over the message log.

Each job takes a session, the directory containing the log, and ``out_dir``, where it stores its
tables and checkpoints. It processes all available messages and returns the stored result. Rerunning
with the same ``out_dir`` resumes from the checkpoint. Additional keyword arguments are passed to
:class:`reelmill.streaming.consumer.Consumer`, to read from Kafka or to run indefinitely.
"""
