"""Reusable DataFrame operators that stay evenly distributed under heavy key skew."""
