"""Ratings and community detection on the opponent graph. Fencers are identified by exact name match."""
