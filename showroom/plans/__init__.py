"""Jobs: each reads raw feeds (or published tables) and returns one DataFrame."""
