"""Datasets, analytics, reports, checks, graph and learning jobs as DataFrame transforms over `Sources`."""
