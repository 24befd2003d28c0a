"""Structured Streaming jobs over arriving bills and bookings."""
