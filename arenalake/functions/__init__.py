"""Column expressions shared by all jobs: JSON, timestamps, hashes and ratios."""
