"""Storage for intermediate data and persistent state on any Hadoop-compatible file system."""
