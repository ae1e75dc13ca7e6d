"""Tests for the corpus operators. All texts, labels and insults in the test data are synthetic."""
