"""Business rules as reusable column expressions, shared by batch and streaming jobs."""
