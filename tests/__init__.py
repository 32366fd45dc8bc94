"""Tests for the tierline library."""

import pytest

pytest.register_assert_rewrite("tests.support")
