"""General-purpose DataFrame operators that Spark lacks, or whose built-in equivalents fail on skewed keys."""
