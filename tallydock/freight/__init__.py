"""Freight warehouse: normalize flat order exports into seven validated tables and build reports on them."""
