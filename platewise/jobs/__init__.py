"""End-to-end jobs. Each takes input and output paths and never overwrites existing output."""
