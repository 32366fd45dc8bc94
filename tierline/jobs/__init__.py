"""Scheduler entry points. Every job is safe to rerun, including after a crash."""
