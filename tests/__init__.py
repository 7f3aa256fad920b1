"""Tests for the gridframe library."""
