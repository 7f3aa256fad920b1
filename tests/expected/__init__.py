"""Brute-force reference implementations of jobs with no SQL reference: plain loops, one file or time slot at a time."""
