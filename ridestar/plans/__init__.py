"""End-to-end jobs: the trip and rating refreshes and the warehouse layout."""
