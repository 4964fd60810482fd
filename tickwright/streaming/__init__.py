"""Structured Streaming jobs: final and running bars, dedup with bounded
state, archives, quarantine, publishing, and the group runner that starts and
stops a set of queries together."""
