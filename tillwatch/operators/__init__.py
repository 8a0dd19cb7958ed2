"""Skew-tolerant DataFrame operators that give exact results and balanced partitions when one key dominates."""
