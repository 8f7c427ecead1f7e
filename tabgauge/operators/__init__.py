"""DataFrame operators for checks, statistics, splits and models."""
