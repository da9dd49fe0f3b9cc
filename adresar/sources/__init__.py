"""Readers and writers for XML deliveries, stored tables, word lists, exports and databases."""
