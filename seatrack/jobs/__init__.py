"""End-to-end batch jobs that read input, apply operators and write user-facing output files."""
