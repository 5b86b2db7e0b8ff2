"""Array kernels that run inside a Spark task on one bounded-size block of rows at a time."""
