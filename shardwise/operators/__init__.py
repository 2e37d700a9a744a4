"""DataFrame-to-DataFrame operations; each is planned by Catalyst and runs on executors."""
