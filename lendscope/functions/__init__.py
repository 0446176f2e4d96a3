"""Column expressions (phones, money, rates, time buckets, text) and label maps."""
