"""Entity resolution: find rows that refer to the same person, as the feed has no person id."""
