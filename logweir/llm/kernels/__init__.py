"""NumPy and Arrow kernels that process one batch of rows within a task. The operators handle partitioning."""
