"""Approximate results from bounded-size sketches and samples, for when exact ones cost too much."""
