"""Table-agnostic DataFrame operators: rollups, encoding, splits, metrics, profiles and checks."""
