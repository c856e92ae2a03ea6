"""The data quality rule catalogue and its outputs: results, scorecard, history, flags and releases."""
