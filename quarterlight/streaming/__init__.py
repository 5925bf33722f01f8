"""Streaming versions of the jobs. Late data is never dropped, because corrections can arrive years later."""
