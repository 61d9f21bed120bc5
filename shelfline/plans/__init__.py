"""Runnable jobs: report jobs, layered builds and incremental loads."""
