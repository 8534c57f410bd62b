"""Cricket matches and ball-by-ball deliveries: loading, cleaning, frequencies and ratings."""
