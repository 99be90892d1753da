"""Tests for the seedline package."""
