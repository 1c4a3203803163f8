"""Tests for the redress library."""
