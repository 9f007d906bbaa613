"""DataFrame-to-DataFrame operators on tables of quads and their layouts."""
