"""Tests for the feedhouse package."""
