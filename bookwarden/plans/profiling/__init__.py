"""Data profiling to inform rule design: column profiles, approximate statistics, samples and candidate rules."""
