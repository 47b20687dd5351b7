"""Structured Streaming forms of the incremental jobs.

Each job reads a landing folder of Parquet files as a stream, in the order
the files arrived, and keeps its result current:

* ``trades``  stateful de-duplication of overlapping trade loads and the
  weekly volume-weighted prices kept up to date from them
* ``deals``   the deal table merged one micro-batch at a time, one table
  version per batch
* ``events``  repeated web events collapsed into bursts with session windows

Progress lives in a checkpoint folder, so a restarted job resumes where it
stopped and a replayed micro-batch does not change the result.
"""

__all__ = []
