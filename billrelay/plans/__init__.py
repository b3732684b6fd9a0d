"""Billing rules as DataFrame transformations that select due bills and build their rows. No data is written here."""
