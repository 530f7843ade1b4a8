"""Ready-made queries over a folder of tables, and the end-to-end selection job."""
