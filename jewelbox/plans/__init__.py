"""Whole-warehouse plans: the model graph, full and selective rebuilds, gated
publishing, incremental merges, and one entry function per job."""
