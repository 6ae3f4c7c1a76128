"""End-to-end batch jobs, from raw input to stored output. Each is safe to rerun after a failure."""
