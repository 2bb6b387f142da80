"""Multi-step pipelines: the quality-gated daily refresh, its variants and the incremental mart."""
