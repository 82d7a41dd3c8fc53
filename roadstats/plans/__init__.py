"""Runnable jobs: each reads the project's tables from a folder and returns a DataFrame."""
