"""Jobs that write: the end-to-end load, the golden-table publish and the CSV export."""
