"""Brute-force Python reference implementations of the library's jobs, sharing only its schemas."""
