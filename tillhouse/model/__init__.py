"""Table definitions as pure DataFrame transformations. `plans` persists the results."""
