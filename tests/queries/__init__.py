"""Tests for the predefined queries over full extracts."""
