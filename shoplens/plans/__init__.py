"""Runnable jobs: one function per published table, and the full refresh."""
