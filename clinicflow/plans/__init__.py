"""End-to-end jobs and runnable queries."""
