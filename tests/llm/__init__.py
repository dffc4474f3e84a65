"""Tests for the corpus operators. All texts, names, insults and URLs in these tests are synthetic."""
