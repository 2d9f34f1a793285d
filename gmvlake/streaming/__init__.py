"""Structured Streaming jobs: history updates, live daily GMV, event de-duplication."""
