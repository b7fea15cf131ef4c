"""Jobs over the warehouse-performance tables, each a function of (spark, data_dir)."""
