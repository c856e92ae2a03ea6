"""Generic DataFrame operators that handle heavy key skew and contain no insurance-specific logic."""
