"""Preventive controls applied at capture, assessment and reconciliation, before defects reach reporting."""
