"""Jobs: compositions of sources, operators and sinks, each a function of (spark, root)."""
