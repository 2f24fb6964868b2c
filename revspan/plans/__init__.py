"""Jobs that write outputs: exports, the whole reporting run, merges."""
