"""Sketch-based capacity estimates for the topic and the serving table."""
