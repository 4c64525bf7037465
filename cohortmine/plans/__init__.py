"""End-to-end jobs: each reads a data folder and returns (and where needed writes) its result."""
