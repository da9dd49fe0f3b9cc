"""Jobs that write to a warehouse: imports, merges and search table maintenance."""
