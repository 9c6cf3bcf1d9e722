"""Plans: end-to-end jobs that chain the operators over a data folder."""
