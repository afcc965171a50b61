"""Analyses of the popular track catalog: cleaning, profiling, distributions, rankings, title words and models."""
