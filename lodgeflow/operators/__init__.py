"""DataFrame -> DataFrame operators: cleaning, merges, integrity checks, reports and history."""
