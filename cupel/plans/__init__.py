"""Lazy query plans for the warehouse model: bronze to silver, and silver to the star schema."""
