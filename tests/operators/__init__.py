"""Operator tests using hand-written cases and brute-force reference implementations."""
