"""Structured Streaming jobs. All retain late-arriving rows and resume exactly where they stopped."""
