"""Writers for vector files, versioned tables and problem reports."""
