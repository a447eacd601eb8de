"""Statistical models of ratings, delivery times and rewards. They do not affect payouts."""
