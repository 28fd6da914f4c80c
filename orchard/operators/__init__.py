"""Reusable operators: sliced per-key windows and rankings (`sequences`),
exact order statistics (`stats`), range lookups (`joins`), blocked pair
statistics and scoring (`similarity`), skew plans (`skew`), keyed and
row-level helpers (`relational`) and graph loops (`graphs`)."""
