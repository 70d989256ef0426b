"""Retail sales fact table, its SCD Type 2 dimensions, and the promotion-effectiveness mart built from them."""
