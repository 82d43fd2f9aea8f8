"""Retail purchase analytics: spending, top products, basket analysis, customer segments and recommendations."""
