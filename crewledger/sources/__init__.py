"""I/O for source extracts, text exports, stored tables, scratch space and the catalog."""
