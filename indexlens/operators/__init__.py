"""DataFrame -> DataFrame building blocks of the index analytics."""
