"""Column-expression helpers: JSON typing, UTC calendar maths, geometry, checked broadcast."""
