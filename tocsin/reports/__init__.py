"""Predefined report tables for the charts, built from the generic operators."""
