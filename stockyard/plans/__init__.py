"""Multi-step jobs: building the warehouse, loading, maintenance and publishing."""
