"""Central definitions of the shop's tables: columns, types, defaults, constraints and keys."""
