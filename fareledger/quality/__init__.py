"""Data quality: checks that gate a build, additional audits, and feed profiling."""
