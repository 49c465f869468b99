"""DataFrame operators: hierarchy, unification, checks, lookups and estimates."""
