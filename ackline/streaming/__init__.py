"""Streaming consumers and the results they maintain incrementally per micro-batch."""
