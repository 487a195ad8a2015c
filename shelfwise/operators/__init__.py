"""DataFrame operators that Spark lacks, or whose built-in versions send all rows of a hot key to a single task."""
