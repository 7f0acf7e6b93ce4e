"""Numerical fitting routines that run inside Spark tasks, vectorised over series."""
