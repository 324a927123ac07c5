"""Readers and writers for raw exports, lookup tables, the layered warehouse and shared scratch space."""
