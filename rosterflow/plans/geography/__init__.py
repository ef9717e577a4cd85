"""Geographic analysis of served profiles, by address and by coordinates."""
