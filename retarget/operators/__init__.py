"""DataFrame operators: selection, suppression, collapsing, ranking, counting."""
