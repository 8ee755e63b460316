"""Booking and settlement analytics for a travel agency, on Apache Spark."""
