"""Reusable distributed building blocks shared by the jobs."""
