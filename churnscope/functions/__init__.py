"""Column-level helpers: categories, rounding, dates, tiers and flags."""
