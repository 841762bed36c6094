"""Column expressions shared by the jobs: prices, currencies, keys, URLs, time."""
