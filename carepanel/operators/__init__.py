"""DataFrame -> DataFrame building blocks of the preparation jobs."""
