"""Structured Streaming versions of the feeds and the daily outbox.

Every stream keeps its progress and state in a checkpoint folder and writes
each micro-batch to a folder named by its batch number, overwriting it. A
batch replayed after a stop therefore rewrites the same folder, and a
restarted query resumes from the last committed batch: the stored result
holds each input once.
"""
