"""Streaming loads and monitors that resume from their checkpoints on restart."""
