"""Portfolio reports behind the management metrics. Policies and customers are deduplicated to the minimum row per key."""
