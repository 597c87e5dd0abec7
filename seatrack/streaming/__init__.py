"""Structured Streaming jobs on the live feed.

Each job stores its checkpoint and tables in one directory. When restarted from that directory, it
resumes with exactly-once output. Results do not depend on micro-batch boundaries.
"""
