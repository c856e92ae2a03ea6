"""Seeded test data generation at any scale, defect injection, and verification that the rules detect the defects."""
