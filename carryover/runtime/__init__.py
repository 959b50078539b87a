"""Runtime support for Spark jobs: session configuration, shared storage and concurrency."""
