"""Data quality checks that report source issues, the fixes applied by cleaning and the issues that remain."""
