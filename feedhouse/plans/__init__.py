"""End-to-end jobs that compose operators and write to a warehouse."""
