"""Coil warehouse transformations: staging, business rules, star schema and data tests."""
