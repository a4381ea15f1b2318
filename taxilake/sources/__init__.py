"""Reading and writing the lake: raw feeds, zone lookup, stage table, validation outputs."""
