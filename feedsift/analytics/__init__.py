"""Batch reports on the feed, its authors, its routing rules and its vocabulary."""
