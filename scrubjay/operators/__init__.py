"""DataFrame operators: checks, profiles, duplicates, keys, lookups, graphs."""
