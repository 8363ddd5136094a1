"""Generic DataFrame and table operators. They contain no retail logic and avoid sending all of a hot key to one task."""
