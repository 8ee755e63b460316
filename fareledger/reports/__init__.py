"""Commercial and finance reports built on the models."""
