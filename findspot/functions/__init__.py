"""Column expressions and array kernels that run on executors."""
