"""Column expressions: predicates, id rules, name rules and text formats."""
