"""Structured Streaming jobs over arriving event-log files.

The source is the log folder itself: each new file is read whole (so its
lines can be numbered and it lands in exactly one micro-batch), parsed and
typed like the batch load.  Progress lives in the query's checkpoint, so a
restarted job resumes after the last committed micro-batch and a path seen
once is never read again.  Sinks write each micro-batch into a folder named
by its batch id with overwrite, so a batch replayed after a failure
replaces its own partial output instead of adding to it.
"""
