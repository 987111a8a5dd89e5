"""I/O for input tables, CSV deliveries, stored outputs and scratch storage."""
