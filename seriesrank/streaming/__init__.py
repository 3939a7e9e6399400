"""Continuous jobs: report lines and feed events processed as they arrive."""
