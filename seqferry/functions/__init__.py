"""Column expressions and the array kernels used by the Arrow UDFs."""
