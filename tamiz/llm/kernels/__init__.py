"""The array arithmetic that the corpus operators run inside tasks, on a bounded slice of rows at a time."""
