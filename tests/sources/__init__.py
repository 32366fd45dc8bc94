"""Tests for tables, landing files and database sources."""
