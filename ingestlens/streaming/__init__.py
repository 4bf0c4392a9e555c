"""Structured Streaming jobs. Each keeps a checkpoint and is safe to stop and restart."""
