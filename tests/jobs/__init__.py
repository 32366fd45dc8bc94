"""Tests for flows and jobs across multiple runs, with late-arriving rows, replays and crashes."""
