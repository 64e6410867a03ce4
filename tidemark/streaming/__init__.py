"""Structured Streaming jobs: landing as records arrive and refreshing the marts they feed."""
