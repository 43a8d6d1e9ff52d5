"""Column expressions using Spark's built-in functions, plus the NumPy routines in `kernels`."""
