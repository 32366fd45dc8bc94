"""Tests for scalar expressions."""
