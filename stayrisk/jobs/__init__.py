"""End-to-end jobs that read a source and publish to an output directory."""
