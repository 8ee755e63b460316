"""Generic DataFrame transformations that take column names as arguments and contain no booking-specific logic."""
