"""Test data builders and simple single-machine reference implementations of the jobs."""
