"""DataFrame-to-DataFrame operators over ratings, users, movies and text."""
