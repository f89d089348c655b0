"""Runnable jobs: each reads the stored tables under a data folder and returns its result."""
