"""Structured Streaming jobs: continuous loading and lab-arrival monitoring."""
