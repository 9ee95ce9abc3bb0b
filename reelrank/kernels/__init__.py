"""NumPy kernels that run inside Spark tasks. Each operates on a bounded-size block of data."""
