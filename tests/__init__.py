"""Library test suite. ``TEST_DATA_DIR`` is the directory containing the sample tables."""
