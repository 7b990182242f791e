"""Writers: text, delimited, sorted and key-partitioned file output."""
