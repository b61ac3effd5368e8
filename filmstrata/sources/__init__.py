"""Readers and writers. A path may be local or on any Hadoop-compatible file system."""
