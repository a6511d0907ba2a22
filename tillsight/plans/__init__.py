"""Plans: jobs that bind operators to stored tables, and multi-step batch plans."""
