"""Spark ML pieces: persistable fitted stages and boosted-tree training and scoring."""
