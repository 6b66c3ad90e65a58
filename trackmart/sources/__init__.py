"""Read inputs and store tables, folders and intermediate results on any Hadoop file system."""
