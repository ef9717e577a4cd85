"""Producer jobs: fetch, validate and flatten service profiles, then publish them to the topic."""
