"""The six management metrics, available as reports and published views over raw or validated records."""
