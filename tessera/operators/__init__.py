"""Table changes, surrogate keys, integrity checks, validated loads and normalization."""
