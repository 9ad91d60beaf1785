"""Library test suite. TEST_DATA_DIR points to the parent of the sample data folders."""
