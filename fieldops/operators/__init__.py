"""DataFrame -> DataFrame building blocks of the worklist jobs."""
