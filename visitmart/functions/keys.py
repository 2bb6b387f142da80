"""Hash-based surrogate keys, which tasks can compute independently and which are stable across rebuilds."""

# 32-byte SHA-256 hash of the entire row. Timestamps are serialized with microsecond precision.
ROW_HASH = "unhex(sha2(to_json(struct(*), map('timestampNTZFormat', 'G yyyy-MM-dd HH:mm:ss.SSSSSS')), 256))"


def surrogate_key(natural_id: str) -> str:
    """Return SQL for a record's surrogate key, which is null if the natural id is null."""
    return f"md5({natural_id})"


def version_key(natural_id: str, effective_from: str) -> str:
    """Return SQL for the surrogate key of a record version, which is null if either input is null."""
    return surrogate_key(f"concat({natural_id}, '|', CAST({effective_from} AS string))")
