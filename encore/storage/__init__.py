"""Storage for intermediate and final results on any file system that Spark can access."""
