"""DataFrame operators: the layered models, reports, checks and monitors."""
