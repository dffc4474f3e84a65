"""Tests for the library. All records created by the tests are synthetic."""
